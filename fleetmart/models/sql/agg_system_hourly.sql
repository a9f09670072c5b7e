-- uses: fct_station_availability
SELECT timezone('UTC', capture_date + to_hours(capture_hour)) AS hour_start, capture_date, capture_hour,
    region_id, region_name, count(DISTINCT station_id) AS stations, count(*) AS observations,
    count(*) FILTER (is_operational) AS operational_observations,
    sum(num_bikes_available)::BIGINT AS bikes_available,
    sum(num_ebikes_available)::BIGINT AS ebikes_available,
    sum(num_docks_available)::BIGINT AS docks_available,
    round(sum(round(bike_fill_rate * 1e4)) / count(bike_fill_rate)) / 1e4 AS avg_fill_rate,
    round(count(*) FILTER (is_operational IS NOT TRUE) * 1e4 / observations) / 1e4 AS downtime_rate,
    round(count(*) FILTER (is_empty) * 1e4 / nullif(operational_observations, 0)) / 1e4 AS empty_rate,
    round(count(*) FILTER (is_full) * 1e4 / nullif(operational_observations, 0)) / 1e4 AS full_rate,
    round(sum(report_lag_seconds) * 1e1 / count(report_lag_seconds)) / 1e1 AS avg_report_lag_seconds
FROM fct_station_availability
GROUP BY capture_date, capture_hour, region_id, region_name
