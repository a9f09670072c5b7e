-- uses: status_drift
SELECT drift_level, field_name, drift_kind, count(*) AS occurrences, count(DISTINCT file_path) AS file_count,
    min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM status_drift
GROUP BY ALL
