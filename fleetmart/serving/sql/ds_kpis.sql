-- uses: mart_station_health
SELECT count(*) AS stations_monitored, count(*) FILTER (is_chronic) AS chronic_problem_stations,
    avg(downtime_rate) AS downtime_rate, avg(empty_rate) AS empty_rate
FROM mart_station_health
