-- uses: silver_station_status
SELECT station_id, captured_at,
    concat_ws(',',
        if(is_operational AND total_docks NOT BETWEEN 1 AND 200, 'dock_total', NULL),
        if(station_id IS NULL OR num_bikes_available IS NULL OR num_docks_available IS NULL OR is_operational IS NULL,
            'missing_value', NULL),
        if(least(num_bikes_available, num_docks_available) < 0, 'negative_count', NULL),
        if(_rescued_data IS NOT NULL, 'schema_drift', NULL)
    ) AS reasons,
    _source_file
FROM silver_station_status
WHERE reasons <> ''
