-- For the three incremental runs: the load time that each sees up to, and the capture time it takes rows after.
-- A run always takes the newest capture that it sees, so its successor's cutoff follows from the raw rows.
WITH clocks AS (
    SELECT unnest([1, 2, 3]) AS run, max(_ingested_at) - to_hours(unnest([168, 24, 0])) AS clock FROM station_status_raw
), marks AS (
    SELECT *, (SELECT max(captured_at) FROM station_status_raw WHERE _ingested_at <= clock) AS high_water FROM clocks
)
SELECT run, clock,
    CASE WHEN run = 1 THEN '-infinity'
        ELSE coalesce(lag(high_water) OVER (ORDER BY run) - INTERVAL 3 HOUR, make_timestamptz(0)) END AS cutoff
FROM marks
