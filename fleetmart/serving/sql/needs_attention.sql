-- uses: mart_station_health
SELECT ranked_by, is_chronic,
    (row_number() OVER (PARTITION BY ranked_by, is_chronic ORDER BY rate DESC, station_id))::INTEGER AS list_rank,
    station_id, station_name, region_name, health_status, rate
FROM (UNPIVOT mart_station_health ON empty_rate, downtime_rate INTO NAME ranked_by VALUE rate)
WHERE station_name <> 'Unknown station' AND region_name <> 'Unknown'
QUALIFY list_rank <= 20
