SELECT 'station_status_raw' AS child_table, 'station_id' AS column_name, station_id AS missing_value,
    count(*) AS child_rows
FROM station_status_raw ANTI JOIN catalog_loads USING (station_id)
WHERE station_id IS NOT NULL
GROUP BY station_id
UNION ALL
SELECT 'catalog_loads', 'region_id', region_id, count(*)
FROM catalog_loads ANTI JOIN system_regions_raw USING (region_id)
WHERE region_id IS NOT NULL
GROUP BY region_id
