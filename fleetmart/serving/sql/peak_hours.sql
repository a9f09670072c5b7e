-- uses: agg_system_hourly
SELECT region_id, region_name, capture_hour, count(*) AS day_count, avg(avg_fill_rate) AS avg_fill_rate,
    avg(empty_rate) AS empty_rate, avg(full_rate) AS full_rate, avg(downtime_rate) AS downtime_rate
FROM agg_system_hourly
WHERE region_name <> 'Unknown'
GROUP BY ALL
