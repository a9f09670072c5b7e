-- uses: silver_station_status
SELECT station_id, captured_at, unnest(list_where(
    ['station_id', 'captured_at', 'num_bikes_available', 'num_docks_available', 'is_operational'],
    [station_id IS NULL, captured_at IS NULL, num_bikes_available IS NULL, num_docks_available IS NULL,
        is_operational IS NULL]
)) AS column_name
FROM silver_station_status
