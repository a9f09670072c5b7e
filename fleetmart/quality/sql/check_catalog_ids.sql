SELECT captured_at, station_id, if(station_id IS NULL, 'missing_id', 'repeated_id') AS defect, count(*) AS row_count
FROM catalog_loads
GROUP BY captured_at, station_id
HAVING count(station_id) <> 1
