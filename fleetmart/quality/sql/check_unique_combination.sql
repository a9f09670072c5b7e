SELECT station_id, captured_at, count(*) AS occurrences, count(DISTINCT _ingested_at) AS loads,
    count(DISTINCT [num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available,
        num_docks_disabled, is_installed, is_renting, is_returning, last_reported]) AS variants
FROM station_status_raw
GROUP BY station_id, captured_at
HAVING occurrences > 1
