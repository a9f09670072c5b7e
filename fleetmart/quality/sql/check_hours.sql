-- Every full hour of each date with a status load, and of the date after.
SELECT DISTINCT timezone('UTC', day + to_hours(hours)) AS checked_at
FROM (SELECT DISTINCT timezone('UTC', _ingested_at)::DATE AS day FROM station_status_raw), range(48) AS offsets(hours)
