-- uses: parsed_polls
SELECT feed, timezone('UTC', captured_at)::DATE AS dt, captured_at, source_url, record_key, record_count,
    regexp_replace(payload, '[\r\n]', ' ', 'g') AS payload
FROM parsed_polls
WHERE is_valid
QUALIFY poll_id = max(poll_id) OVER (PARTITION BY feed, captured_at, source_url)
