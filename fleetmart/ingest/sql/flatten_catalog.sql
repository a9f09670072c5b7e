-- uses: record_fields
SELECT captured_at,
    max(as_text) FILTER (name = 'station_id') AS station_id,
    max(as_text) FILTER (name = 'name') AS station_name,
    max(as_text) FILTER (name = 'short_name') AS short_name,
    max(as_number) FILTER (name = 'lat') AS latitude,
    max(as_number) FILTER (name = 'lon') AS longitude,
    max(as_integer) FILTER (name = 'capacity') AS capacity,
    max(as_text) FILTER (name = 'region_id') AS region_id,
    max(as_text) FILTER (name = 'station_type') AS station_type,
    max(as_boolean) FILTER (name = 'has_kiosk') AS has_kiosk
FROM record_fields
WHERE feed = 'station_information'
GROUP BY file_path, position, captured_at
