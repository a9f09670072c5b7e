-- uses: mart_station_health
SELECT station_id, station_name, region_name, latitude, longitude, capacity, health_status, is_chronic,
    downtime_rate, empty_rate, full_rate, avg_fill_rate, observations
FROM mart_station_health
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
