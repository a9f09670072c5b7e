-- uses: land_captures
-- The landed polls in the shape of the file tables.
SELECT concat_ws(' ', feed, captured_at, source_url) AS file_path, feed, captured_at AS landed_at,
    json_object('captured_at', captured_at::VARCHAR, 'source_url', source_url, 'payload', payload::JSON)::VARCHAR
        AS body
FROM land_captures
