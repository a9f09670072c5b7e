-- uses: fct_station_availability
WITH questions AS (
    FROM (SELECT DISTINCT station_id FROM fct_station_availability WHERE station_id IS NOT NULL),
        (SELECT DISTINCT timezone('UTC', capture_date + TIME '15:00:00') AS asked_at FROM fct_station_availability)
)
SELECT questions.*, captured_at, (epoch_us(asked_at) - epoch_us(captured_at)) // 1000000 AS age_seconds, station_key,
    region_name, num_bikes_available, num_ebikes_available, num_docks_available, bike_fill_rate, is_operational
FROM questions ASOF JOIN fct_station_availability AS facts
    ON facts.station_id = questions.station_id AND asked_at >= captured_at
