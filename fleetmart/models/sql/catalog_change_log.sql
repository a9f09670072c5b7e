-- uses: snap_station_information
WITH moments AS (
    SELECT DISTINCT station_id, unnest([valid_from, valid_to]) AS changed_at FROM snap_station_information
)
SELECT moments.station_id, changed_at,
    CASE WHEN old.valid_from IS NULL THEN 'LISTED' WHEN new.valid_from IS NULL THEN 'DELISTED'
        WHEN old.valid_to = changed_at THEN 'CHANGED' ELSE 'RELISTED' END AS change_type,
    CASE WHEN change_type IN ('CHANGED', 'RELISTED') THEN concat_ws(',',
        if(old.capacity IS DISTINCT FROM new.capacity, 'capacity', NULL),
        if(old.has_kiosk IS DISTINCT FROM new.has_kiosk, 'has_kiosk', NULL),
        if(old.latitude IS DISTINCT FROM new.latitude, 'latitude', NULL),
        if(old.longitude IS DISTINCT FROM new.longitude, 'longitude', NULL),
        if(old.region_id IS DISTINCT FROM new.region_id, 'region_id', NULL),
        if(old.short_name IS DISTINCT FROM new.short_name, 'short_name', NULL),
        if(old.station_name IS DISTINCT FROM new.station_name, 'station_name', NULL),
        if(old.station_type IS DISTINCT FROM new.station_type, 'station_type', NULL)
    ) END AS changed_columns,
    old.capacity AS old_capacity, new.capacity AS new_capacity
FROM moments
ASOF LEFT JOIN snap_station_information AS old ON old.station_id = moments.station_id AND changed_at > old.valid_from
LEFT JOIN snap_station_information AS new ON new.station_id = moments.station_id AND new.valid_from = changed_at
WHERE changed_at IS NOT NULL
