-- uses: parsed_files
SELECT file_path,
    CASE WHEN captured_at IS NULL THEN 'unreadable'
        WHEN json_array_length(document, '$.payload.data.stations') > 0 THEN 'ok'
        ELSE 'no_records' END AS file_status,
    captured_at,
    CASE WHEN captured_at IS NOT NULL AND json_type(document, '$.source_url') = 'VARCHAR'
        THEN document ->> 'source_url' END AS source_url,
    CASE WHEN captured_at IS NOT NULL
        THEN coalesce(json_array_length(document, '$.payload.data.stations'), 0)::BIGINT END AS record_count,
    floor((epoch_us(landed_at) - epoch_us(captured_at)) / 1e6)::BIGINT AS landing_delay_seconds
FROM parsed_files
WHERE is_status
