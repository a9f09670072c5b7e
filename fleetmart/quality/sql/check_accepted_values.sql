SELECT column_name, flag::VARCHAR AS bad_value, count(*) AS occurrences,
    min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM (UNPIVOT station_status_raw ON is_installed, is_renting, is_returning INTO NAME column_name VALUE flag)
WHERE flag NOT IN (0, 1)
GROUP BY ALL
