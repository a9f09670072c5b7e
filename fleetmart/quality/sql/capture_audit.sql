SELECT captured_at, count(*) AS row_count, count(DISTINCT station_id) AS stations, row_count - stations AS surplus_rows
FROM station_status_raw
GROUP BY captured_at
