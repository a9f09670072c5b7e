-- uses: refresh_runs
SELECT * FROM station_status_raw WHERE captured_at > (SELECT cutoff FROM refresh_runs WHERE run = 3)
