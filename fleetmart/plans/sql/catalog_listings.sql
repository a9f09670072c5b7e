-- One row per station and load, with its tracked columns as `attributes`.
SELECT DISTINCT ON (station_id, captured_at) station_id, captured_at,
    struct_pack(station_name, short_name, latitude, longitude, capacity, region_id, station_type, has_kiosk)
        AS attributes
FROM catalog_loads
WHERE station_id IS NOT NULL
ORDER BY station_name DESC NULLS LAST, short_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    capacity DESC NULLS LAST, region_id DESC NULLS LAST, station_type DESC NULLS LAST, has_kiosk DESC NULLS LAST
