WITH names AS (
    SELECT captured_at, unnest(coalesce(nullif(list_distinct(try(json_keys(_rescued_data))), []), [NULL])) AS field_name
    FROM station_status_raw
    WHERE _rescued_data IS NOT NULL
)
SELECT field_name, count(*) AS rescued_rows, min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM names
GROUP BY field_name
