-- uses: refresh_runs
-- The raw rows of each station and capture as the last run that took it saw them.
SELECT raw.*, run
FROM station_status_raw AS raw JOIN refresh_runs ON _ingested_at <= clock AND captured_at > cutoff
QUALIFY run = max(run) OVER (PARTITION BY station_id, captured_at)
