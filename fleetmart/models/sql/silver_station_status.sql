-- uses: dedup_latest
SELECT station_id, captured_at,
    num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
    is_installed <> 0 AS is_installed, is_renting <> 0 AS is_renting, is_returning <> 0 AS is_returning,
    CASE WHEN last_reported BETWEEN epoch(TIMESTAMP '0001-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59')
        THEN make_timestamptz(last_reported * 1000000) END AS last_reported_at,
    try_cast(floor(epoch_us(captured_at) / 1e6)::HUGEINT - last_reported AS INTEGER) AS report_lag_seconds,
    try(num_bikes_available + num_bikes_disabled + num_docks_available + num_docks_disabled) AS total_docks,
    0 NOT IN (is_installed, is_renting, is_returning) AS is_operational,
    CASE WHEN is_operational THEN num_bikes_available = 0 END AS is_empty,
    CASE WHEN is_operational THEN num_docks_available = 0 END AS is_full,
    _rescued_data, _source_file, _ingested_at
FROM dedup_latest
