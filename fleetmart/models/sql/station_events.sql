SELECT station_id, captured_at,
    CASE
        WHEN NOT is_installed::BOOLEAN THEN 'OUT_OF_SERVICE'
        WHEN NOT (is_renting::BOOLEAN OR is_returning::BOOLEAN) THEN 'DISABLED'
        WHEN NOT is_renting::BOOLEAN THEN 'NOT_RENTING'
        WHEN NOT is_returning::BOOLEAN THEN 'NOT_RETURNING'
        WHEN num_bikes_available = 0 THEN 'NO_BIKES'
        WHEN num_docks_available = 0 THEN 'NO_DOCKS'
    END AS event_type,
    num_bikes_available, num_docks_available, _ingested_at
FROM station_status_raw
WHERE event_type IS NOT NULL
