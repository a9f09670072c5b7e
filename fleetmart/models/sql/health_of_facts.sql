-- The health mart over whatever `fct_station_availability` and `dim_station` the including query defines.
WITH rates AS (
    SELECT station_id, count(*) AS observations, count(*) FILTER (is_operational) AS operational_observations,
        round(count(*) FILTER (is_operational IS NOT TRUE) * 1e4 / observations) / 1e4 AS downtime_rate,
        round(count(*) FILTER (is_empty) * 1e4 / nullif(operational_observations, 0)) / 1e4 AS empty_rate,
        round(count(*) FILTER (is_full) * 1e4 / nullif(operational_observations, 0)) / 1e4 AS full_rate,
        round(sum(round(bike_fill_rate * 1e4)) / count(bike_fill_rate)) / 1e4 AS avg_fill_rate,
        min(captured_at) AS first_seen_at, max(captured_at) AS last_seen_at
    FROM fct_station_availability
    GROUP BY station_id
)
SELECT station_id, coalesce(station_name, 'Unknown station') AS station_name, short_name, latitude, longitude,
    capacity, coalesce(region_id, '-1') AS region_id, coalesce(region_name, 'Unknown') AS region_name,
    health_status, greatest(downtime_rate, empty_rate, full_rate) >= 0.5 AS is_chronic,
    labelled.* EXCLUDE (station_id, health_status)
FROM ({health_labels}) AS labelled LEFT JOIN (FROM dim_station WHERE is_current) USING (station_id)
