WITH pauses AS (
    SELECT station_id, captured_at AS silent_from,
        lead(captured_at) OVER (PARTITION BY station_id ORDER BY captured_at) AS resumed_at,
        coalesce(resumed_at, max(captured_at) OVER ()) AS until
    FROM (SELECT DISTINCT station_id, captured_at FROM station_status_raw)
)
SELECT station_id, silent_from, resumed_at, (epoch_us(until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM pauses
WHERE station_id IS NOT NULL AND until > silent_from + INTERVAL 150 MINUTE
