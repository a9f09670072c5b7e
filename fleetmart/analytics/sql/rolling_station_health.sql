-- uses: silver_station_status
WITH dated AS (
    SELECT *, timezone('UTC', captured_at)::DATE AS day FROM silver_station_status
), rates AS (
    SELECT station_id, capture_date, count(*) AS observations,
        round(count(*) FILTER (is_operational IS NOT TRUE) * 1e4 / count(*)) / 1e4 AS downtime_rate,
        round(count(*) FILTER (is_empty) * 1e4 / nullif(count(*) FILTER (is_operational), 0)) / 1e4 AS empty_rate,
        round(count(*) FILTER (is_full) * 1e4 / nullif(count(*) FILTER (is_operational), 0)) / 1e4 AS full_rate
    FROM (SELECT DISTINCT station_id, day AS capture_date FROM dated) JOIN dated USING (station_id)
    WHERE day BETWEEN capture_date - 6 AND capture_date
    GROUP BY ALL
)
SELECT *, lag(health_status) OVER (PARTITION BY station_id ORDER BY capture_date) AS previous_status
FROM ({health_labels})
