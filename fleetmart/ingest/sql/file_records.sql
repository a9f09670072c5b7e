-- uses: parsed_files
-- Each element of the record array of each readable file.
WITH arrays AS (
    SELECT *, json_extract(document, '$.payload.data.' || if(feed = 'system_regions', 'regions', 'stations')) AS records
    FROM parsed_files
    WHERE captured_at IS NOT NULL
)
SELECT is_status, feed, file_path, captured_at, unnest(json_extract(records, '$[*]')) AS record,
    generate_subscripts(json_extract(records, '$[*]'), 1) AS position
FROM arrays
WHERE json_type(records) = 'ARRAY'
