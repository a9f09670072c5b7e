-- uses: rated_status dim_station
SELECT captured_at, timezone('UTC', captured_at)::DATE AS capture_date,
    hour(timezone('UTC', captured_at))::INTEGER AS capture_hour, rated_status.station_id,
    coalesce(station_key, 'UNKNOWN') AS station_key, coalesce(region_id, '-1') AS region_id,
    coalesce(region_name, 'Unknown') AS region_name,
    num_bikes_available, num_ebikes_available, num_docks_available, total_docks, capacity, bike_fill_rate,
    is_operational, is_empty, is_full, report_lag_seconds
FROM rated_status LEFT JOIN dim_station
    ON rated_status.station_id = dim_station.station_id AND station_key <> 'UNKNOWN'
    AND valid_from <= captured_at AND captured_at < coalesce(valid_to, 'infinity')
