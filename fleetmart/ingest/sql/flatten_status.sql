-- uses: record_fields status_drift
SELECT captured_at,
    max(as_text) FILTER (name = 'station_id') AS station_id,
    max(as_integer) FILTER (name = 'num_bikes_available') AS num_bikes_available,
    max(as_integer) FILTER (name = 'num_ebikes_available') AS num_ebikes_available,
    max(as_integer) FILTER (name = 'num_bikes_disabled') AS num_bikes_disabled,
    max(as_integer) FILTER (name = 'num_docks_available') AS num_docks_available,
    max(as_integer) FILTER (name = 'num_docks_disabled') AS num_docks_disabled,
    max(coalesce(as_integer, as_boolean::BIGINT)) FILTER (name = 'is_installed') AS is_installed,
    max(coalesce(as_integer, as_boolean::BIGINT)) FILTER (name = 'is_renting') AS is_renting,
    max(coalesce(as_integer, as_boolean::BIGINT)) FILTER (name = 'is_returning') AS is_returning,
    max(as_integer) FILTER (name = 'last_reported') AS last_reported,
    EXISTS (
        FROM status_drift AS drift
        WHERE drift.file_path = fields.file_path AND coalesce(drift.position, fields.position) = fields.position
    ) AS is_rescued,
    file_path AS _source_file
FROM record_fields AS fields
WHERE is_status
GROUP BY file_path, position, captured_at
