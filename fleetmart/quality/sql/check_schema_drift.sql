-- uses: dedup_latest
SELECT captured_at, station_id, _rescued_data FROM dedup_latest WHERE _rescued_data IS NOT NULL
