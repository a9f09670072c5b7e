-- uses: snap_station_information dim_region
SELECT md5(station_id || '-' || timezone('UTC', valid_from)::VARCHAR) AS station_key, station_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY history.valid_from))::INTEGER AS version_number,
    station_name, short_name, latitude, longitude, capacity, station_type, has_kiosk,
    coalesce(region_id, '-1') AS region_id,
    coalesce((SELECT min(region_name) FROM dim_region WHERE region_id = history.region_id), 'Unknown') AS region_name,
    if(version_number = 1, make_timestamptz(0), valid_from) AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM snap_station_information AS history
UNION ALL BY NAME
SELECT 'UNKNOWN' AS station_key, '-1' AS station_id, 0 AS version_number, 'Unknown station' AS station_name,
    '-1' AS region_id, 'Unknown' AS region_name, make_timestamptz(0) AS valid_from, false AS is_current
