-- uses: silver_station_status
WITH spans AS (
    SELECT *, epoch_us(captured_at) // 1000000 AS since,
        least(lead(since, 1, since) OVER (PARTITION BY station_id ORDER BY captured_at), since + 9000) AS until
    FROM silver_station_status
    WHERE station_id IS NOT NULL
), pieces AS (
    SELECT *, since // 86400 + later AS day, least(until, (day + 1) * 86400) - greatest(since, day * 86400) AS seconds
    FROM spans, range(2) AS days(later)
)
SELECT station_id, DATE '1970-01-01' + day::INTEGER AS service_date, sum(seconds)::BIGINT AS observed_seconds,
    sum(if(is_operational, seconds, 0))::BIGINT AS operational_seconds,
    sum(if(is_empty, seconds, 0))::BIGINT AS empty_seconds,
    sum(if(is_full, seconds, 0))::BIGINT AS full_seconds,
    sum(num_bikes_available * seconds) FILTER (is_operational)
        / sum(seconds) FILTER (is_operational AND num_bikes_available IS NOT NULL) AS mean_bikes
FROM pieces
WHERE seconds > 0
GROUP BY station_id, day
