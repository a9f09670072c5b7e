-- uses: silver_station_status
WITH timed AS (
    SELECT station_id, (is_empty IS TRUE)::INTEGER AS emptiness, timezone('America/New_York', captured_at) AS clock,
        isodow(clock) <= 5 AND hour(clock) IN (7, 8, 9, 16, 17, 18) AS in_rush
    FROM silver_station_status
    WHERE station_id IS NOT NULL AND is_operational
)
SELECT station_id, count(*) FILTER (in_rush) AS rush_observations, count(*) FILTER (NOT in_rush) AS other_observations,
    avg(emptiness) FILTER (in_rush) AS rush_empty_rate, avg(emptiness) FILTER (NOT in_rush) AS other_empty_rate,
    coalesce(rush_empty_rate >= 0.15 AND other_empty_rate < 0.15, false) AS is_rush_only
FROM timed
GROUP BY station_id
