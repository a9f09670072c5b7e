-- uses: labelled_status
SELECT station_id, captured_at, num_bikes_available, num_ebikes_available, num_docks_available, total_docks,
    is_operational, station_state
FROM labelled_status
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY station_id)
