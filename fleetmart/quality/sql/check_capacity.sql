-- uses: fct_station_availability
SELECT station_id, max(capacity) AS catalog_capacity, max(total_docks) AS docks_reported, count(*) AS affected_captures
FROM fct_station_availability
WHERE is_operational AND 2 * capacity < total_docks
GROUP BY ALL
