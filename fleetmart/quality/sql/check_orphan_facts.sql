-- uses: fct_station_availability
SELECT station_id, count(*) AS orphan_facts, min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM fct_station_availability
WHERE station_key = 'UNKNOWN'
GROUP BY ALL
