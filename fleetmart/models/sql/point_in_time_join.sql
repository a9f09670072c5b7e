-- uses: silver_station_status
SELECT status.station_id, status.captured_at, num_bikes_available, station_name, capacity, region_id,
    valid_from, valid_to
FROM silver_station_status AS status LEFT JOIN station_versions
    ON status.station_id = station_versions.station_id
    AND valid_from <= status.captured_at AND status.captured_at < coalesce(valid_to, 'infinity')
