-- uses: agg_system_hourly
SELECT hour_start, count(fill) AS regions, avg(fill) AS avg_fill_rate, min(fill) AS min_fill_rate,
    max(fill) AS max_fill_rate
FROM (SELECT hour_start, avg_fill_rate AS fill FROM agg_system_hourly)
GROUP BY ALL
