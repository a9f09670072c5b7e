-- uses: record_fields
SELECT captured_at,
    max(as_text) FILTER (name = 'region_id') AS region_id,
    max(as_text) FILTER (name = 'name') AS region_name
FROM record_fields
WHERE feed = 'system_regions'
GROUP BY file_path, position, captured_at
