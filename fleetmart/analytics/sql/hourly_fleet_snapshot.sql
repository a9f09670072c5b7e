-- uses: fct_station_availability
WITH states AS (
    SELECT *, timezone('UTC', capture_date + to_hours(capture_hour + ahead)) AS snapshot_at
    FROM fct_station_availability, range(4) AS hours(ahead)
    WHERE station_id IS NOT NULL AND snapshot_at BETWEEN captured_at AND captured_at + INTERVAL 150 MINUTE
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY station_id, snapshot_at)
)
SELECT snapshot_at, region_id, region_name, count(*) AS stations,
    count(*) FILTER (is_operational) AS operational_stations,
    coalesce(sum(num_bikes_available) FILTER (is_operational), 0)::BIGINT AS bikes_available,
    coalesce(sum(num_ebikes_available) FILTER (is_operational), 0)::BIGINT AS ebikes_available,
    coalesce(sum(num_docks_available) FILTER (is_operational), 0)::BIGINT AS docks_available
FROM states
GROUP BY ALL
