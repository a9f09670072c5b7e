-- uses: station_events fct_station_availability
SELECT timezone('UTC', capture_date + to_hours(capture_hour)) AS hour_start, region_id, region_name, event_type,
    count(*) AS event_count, max(facts.captured_at) AS last_event_at
FROM (SELECT DISTINCT station_id, captured_at, event_type FROM station_events) AS events
JOIN fct_station_availability AS facts
    ON facts.station_id IS NOT DISTINCT FROM events.station_id AND facts.captured_at = events.captured_at
GROUP BY ALL
