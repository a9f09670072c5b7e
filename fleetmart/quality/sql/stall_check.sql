-- uses: check_hours
WITH newest AS (
    SELECT checked_at,
        (SELECT max(captured_at) FROM station_status_raw WHERE _ingested_at <= checked_at) AS latest_capture
    FROM check_hours
    WHERE hour(timezone('UTC', checked_at)) IN (0, 6, 12, 18)
)
SELECT *, floor((epoch_us(checked_at) - epoch_us(latest_capture)) / 1e6)::BIGINT AS age_seconds,
    (checked_at <= latest_capture + INTERVAL 150 MINUTE) IS NOT TRUE AS is_stalled
FROM newest
