-- uses: silver_station_status
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY captured_at)
        - row_number() OVER (PARTITION BY station_id, is_operational, last_reported_at ORDER BY captured_at) AS spell
    FROM silver_station_status
    WHERE station_id IS NOT NULL
)
SELECT station_id, min(captured_at) AS frozen_from, max(captured_at) AS frozen_until, last_reported_at,
    count(*) AS observations
FROM numbered
WHERE is_operational AND last_reported_at IS NOT NULL
GROUP BY station_id, last_reported_at, spell
HAVING frozen_until > frozen_from + INTERVAL 150 MINUTE
