SELECT *
FROM station_status_raw
QUALIFY row_number() OVER (
    PARTITION BY station_id, captured_at
    ORDER BY _ingested_at DESC, _source_file DESC, num_bikes_available DESC NULLS LAST,
        num_ebikes_available DESC NULLS LAST, num_bikes_disabled DESC NULLS LAST,
        num_docks_available DESC NULLS LAST, num_docks_disabled DESC NULLS LAST, is_installed DESC NULLS LAST,
        is_renting DESC NULLS LAST, is_returning DESC NULLS LAST, last_reported DESC NULLS LAST,
        _rescued_data DESC NULLS LAST
) = 1
