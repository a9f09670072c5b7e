-- uses: silver_station_status
-- Each status row with the event that its values give, or 'NORMAL'.
WITH station_status_raw AS (FROM silver_station_status)
SELECT status.*, coalesce(event_type, 'NORMAL') AS station_state
FROM silver_station_status AS status LEFT JOIN ({station_events}) AS events USING (station_id, captured_at)
WHERE station_id IS NOT NULL
