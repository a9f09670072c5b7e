-- uses: fct_station_availability dim_station
WITH located AS (
    SELECT facts.station_id, captured_at, num_bikes_available, is_operational, is_empty, latitude,
        if(abs(latitude) = 90, 0, longitude) AS longitude
    FROM fct_station_availability AS facts JOIN dim_station USING (station_key)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), pairs AS (
    SELECT one, other
    FROM located AS one JOIN located AS other ON one.captured_at = other.captured_at
    WHERE one.is_empty AND other.is_operational AND other.num_bikes_available > 0
), nearest AS (
    SELECT one.station_id AS station_id, one.captured_at AS captured_at, count(*) OVER same_need AS found,
        other.station_id AS nearest_station_id, distance_m, other.num_bikes_available AS nearest_bikes
    FROM ({measured_pairs})
    WHERE distance_m <= 500
    WINDOW same_need AS (PARTITION BY one.station_id, one.captured_at)
    QUALIFY row_number() OVER (same_need ORDER BY distance_m, other.station_id) = 1
)
SELECT station_id, captured_at, coalesce(found, 0) AS alternatives, nearest_station_id, distance_m, nearest_bikes
FROM located LEFT JOIN nearest USING (station_id, captured_at)
WHERE is_empty
