-- uses: mart_station_health
WITH RECURSIVE unhealthy AS (
    SELECT station_id, health_status, is_chronic, latitude, longitude
    FROM mart_station_health
    WHERE health_status <> 'HEALTHY' AND abs(latitude) <= 90 AND abs(longitude) <= 180
), pairs AS (
    SELECT one, other FROM unhealthy AS one JOIN unhealthy AS other ON abs(one.latitude - other.latitude) < 0.005
), links AS (
    SELECT one.station_id AS station_id, other.station_id AS neighbour FROM ({measured_pairs}) WHERE distance_m <= 500
), reached(origin, station_id) AS (
    SELECT station_id, station_id FROM unhealthy
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (station_id)
)
SELECT station_id, health_status, area_id, count(*) OVER same_area AS area_stations,
    count(*) FILTER (is_chronic) OVER same_area AS area_chronic
FROM unhealthy JOIN (SELECT station_id, min(origin) AS area_id FROM reached GROUP BY ALL) USING (station_id)
WINDOW same_area AS (PARTITION BY area_id)
