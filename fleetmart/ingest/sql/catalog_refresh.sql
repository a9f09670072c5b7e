-- uses: parsed_files flatten_catalog flatten_regions
WITH records AS (
    SELECT 'station_information' AS feed, * FROM flatten_catalog
    UNION ALL BY NAME
    SELECT 'system_regions' AS feed, * FROM flatten_regions
)
SELECT *
FROM records
WHERE captured_at = (SELECT max(captured_at) FROM parsed_files WHERE parsed_files.feed = records.feed)
