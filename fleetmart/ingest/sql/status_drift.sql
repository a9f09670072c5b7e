-- uses: parsed_files record_fields
-- Each appearance of a field that is new or mistyped in a readable status file.
WITH declared(drift_level, names, kinds) AS (VALUES
    ('envelope', ['captured_at', 'source_url'], ['VARCHAR']),
    ('envelope', ['payload'], ['OBJECT']),
    ('payload', ['last_updated', 'ttl'], ['INTEGER']),
    ('payload', ['data'], ['OBJECT']),
    ('data', ['stations'], ['ARRAY']),
    ('record', ['station_id'], ['VARCHAR']),
    ('record', ['is_installed', 'is_renting', 'is_returning'], ['INTEGER', 'BOOLEAN']),
    ('record', ['num_bikes_available', 'num_ebikes_available', 'num_bikes_disabled', 'num_docks_available',
        'num_docks_disabled', 'last_reported'], ['INTEGER'])
), levels(drift_level, path) AS (VALUES ('envelope', '$'), ('payload', '$.payload'), ('data', '$.payload.data')
), outer_fields AS (
    SELECT file_path, captured_at, drift_level, json_extract(document, path) AS parent,
        unnest(json_keys(document, path)) AS name
    FROM parsed_files, levels
    WHERE is_status AND captured_at IS NOT NULL
), fields AS (
    SELECT file_path, captured_at, drift_level, NULL AS position, name,
        json_type(parent, '/' || name) AS kind, parent ->> ('/' || name) AS content
    FROM outer_fields
    UNION ALL
    SELECT file_path, captured_at, 'record', position, name, kind, content
    FROM record_fields
    WHERE is_status AND name IS NOT NULL
)
SELECT file_path, captured_at, position, fields.drift_level, name AS field_name,
    if(kinds IS NULL, 'unexpected', 'wrong_type') AS drift_kind
FROM fields LEFT JOIN declared ON declared.drift_level = fields.drift_level AND list_contains(names, name)
WHERE kinds IS NULL OR kind <> 'NULL'
    AND NOT list_contains(kinds, if(kind LIKE '%BIGINT' AND try_cast(content AS BIGINT) IS NOT NULL, 'INTEGER', kind))
