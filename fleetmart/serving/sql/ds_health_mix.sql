-- uses: mart_station_health
SELECT health_status, count(*) AS stations, round(sum(capacity) * 1e1 / count(capacity)) / 1e1 AS avg_capacity,
    avg(empty_rate) AS empty_rate
FROM mart_station_health
GROUP BY health_status
