-- uses: silver_station_status
WITH centred AS (
    SELECT station_id, captured_at, num_bikes_available,
        median(num_bikes_available::DOUBLE) OVER same_hour AS usual_bikes
    FROM silver_station_status
    WHERE station_id IS NOT NULL AND is_operational AND num_bikes_available IS NOT NULL
    WINDOW same_hour AS (PARTITION BY station_id, hour(timezone('UTC', captured_at)))
    QUALIFY count(*) OVER same_hour >= 7
)
SELECT *, median(abs(num_bikes_available - usual_bikes))
    OVER (PARTITION BY station_id, hour(timezone('UTC', captured_at))) AS spread
FROM centred
QUALIFY abs(num_bikes_available - usual_bikes) > 5 * greatest(spread, 1)
