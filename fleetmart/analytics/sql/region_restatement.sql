-- uses: fct_station_availability dim_station
SELECT facts.region_id AS region_then, coalesce(today.region_id, '-1') AS region_now,
    count(DISTINCT station_id) AS stations, count(*) AS observations, count(*) FILTER (is_empty) AS empty_observations
FROM fct_station_availability AS facts LEFT JOIN (FROM dim_station WHERE is_current) AS today USING (station_id)
GROUP BY ALL
