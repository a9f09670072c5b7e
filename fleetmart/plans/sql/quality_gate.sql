WITH earlier AS (
    SELECT * FROM station_status_raw QUALIFY _ingested_at <= max(_ingested_at) OVER () - INTERVAL 168 HOUR
), attempts AS (
    SELECT *, 1 AS published_attempt FROM (WITH station_status_raw AS (FROM earlier) FROM ({publishable_health}))
    UNION ALL
    SELECT *, 2 FROM ({publishable_health})
)
SELECT * FROM attempts QUALIFY published_attempt = max(published_attempt) OVER ()
