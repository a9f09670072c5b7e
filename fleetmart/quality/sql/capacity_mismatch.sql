-- uses: fct_station_availability
WITH newest AS (
    FROM fct_station_availability
    WHERE is_operational AND capacity IS NOT NULL AND total_docks IS NOT NULL
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY station_id)
)
SELECT region_id, region_name, count(*) AS stations,
    count(*) FILTER (capacity < total_docks) AS below_docks,
    count(*) FILTER (capacity = total_docks) AS equal_docks,
    count(*) FILTER (capacity > total_docks) AS above_docks,
    sum(capacity)::BIGINT AS capacity_total, sum(total_docks)::BIGINT AS docks_total
FROM newest
GROUP BY ALL
