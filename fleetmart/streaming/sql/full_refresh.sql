-- uses: station_events
-- The outdated rule differs only where a shortage comes together with a fault.
WITH labels AS (
    SELECT captured_at, event_type, false AS is_old FROM station_events
    UNION ALL
    SELECT captured_at,
        CASE 0 WHEN num_bikes_available THEN 'NO_BIKES' WHEN num_docks_available THEN 'NO_DOCKS' ELSE event_type END,
        true
    FROM station_events
)
SELECT timezone('UTC', captured_at)::DATE AS capture_date, event_type,
    count(*) FILTER (is_old) AS events_before, count(*) FILTER (NOT is_old) AS events_after
FROM labels
GROUP BY ALL
