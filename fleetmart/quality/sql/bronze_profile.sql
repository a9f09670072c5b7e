SELECT count(*) AS row_count, count(DISTINCT captured_at) AS captures, count(DISTINCT station_id) AS stations,
    min(captured_at) AS first_capture, max(captured_at) AS latest_capture, count(_rescued_data) AS rescued_rows
FROM station_status_raw
