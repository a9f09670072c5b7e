SELECT region_id, region_name, _ingested_at AS loaded_at FROM system_regions_raw
UNION ALL
VALUES ('-1', 'Unknown', NULL)
