-- uses: silver_station_status
WITH steps AS (
    SELECT station_id, captured_at, num_bikes_available - lag(num_bikes_available) OVER in_order AS change
    FROM silver_station_status
    WHERE station_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY station_id ORDER BY captured_at)
    QUALIFY is_operational AND num_bikes_available >= 0
        AND lag(is_operational AND num_bikes_available >= 0) OVER in_order
        AND captured_at <= lag(captured_at) OVER in_order + INTERVAL 150 MINUTE
)
SELECT station_id, timezone('UTC', captured_at)::DATE AS capture_date, count(*) AS steps,
    sum(if(change > 0, change, 0))::BIGINT AS bikes_in, sum(if(change < 0, -change, 0))::BIGINT AS bikes_out,
    bikes_in - bikes_out AS net_change, max(abs(change)) AS largest_change
FROM steps
GROUP BY station_id, capture_date
