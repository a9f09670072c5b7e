-- Every landed file with its JSON document, and its capture time if it is readable.
WITH files AS (
    SELECT true AS is_status, 'station_status' AS feed, file_path, landed_at, body FROM status_files
    UNION ALL
    SELECT false, feed, file_path, landed_at, body FROM catalog_files
), parsed AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS document FROM files
)
SELECT *, CASE WHEN regexp_matches(document ->> 'captured_at', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
    THEN try_cast(document ->> 'captured_at' AS TIMESTAMPTZ) END AS captured_at
FROM parsed
