-- uses: parsed_polls
SELECT feed, captured_at, count(*) AS polls,
    count(*) FILTER (NOT is_valid) AS failed_polls,
    count(*) FILTER (is_valid AND record_count = 0) AS empty_polls,
    sum(record_count)::BIGINT AS records, max(record_count) AS max_records,
    string_agg(DISTINCT record_key, ',' ORDER BY record_key) AS record_keys
FROM parsed_polls
GROUP BY feed, captured_at
