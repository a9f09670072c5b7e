-- uses: rows_taken
WITH station_status_raw AS (SELECT * EXCLUDE (run) FROM rows_taken)
FROM ({silver_station_status})
