-- uses: silver_station_status
WITH changes AS (
    FROM silver_station_status
    WHERE station_id IS NOT NULL AND is_operational IS NOT NULL
    QUALIFY is_operational IS DISTINCT FROM lag(is_operational) OVER (PARTITION BY station_id ORDER BY captured_at)
), timed AS (
    SELECT *, lead(captured_at) OVER (PARTITION BY station_id ORDER BY captured_at) AS next_change,
        if(is_operational, NULL, (epoch_us(next_change) - epoch_us(captured_at)) // 1000000) AS repair_seconds
    FROM changes
)
SELECT station_id, count(*) FILTER (NOT is_operational) AS outages, count(repair_seconds) AS repaired_outages,
    avg(repair_seconds) AS mean_repair_seconds, max(repair_seconds) AS max_repair_seconds,
    max(captured_at) FILTER (NOT is_operational AND next_change IS NULL) AS down_since
FROM timed
GROUP BY station_id
