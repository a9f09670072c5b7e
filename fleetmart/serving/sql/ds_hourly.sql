-- uses: agg_system_hourly
SELECT hour_start, capture_hour, region_name, avg_fill_rate, empty_rate, full_rate, downtime_rate,
    bikes_available, docks_available, stations
FROM agg_system_hourly
WHERE region_name <> 'Unknown'
