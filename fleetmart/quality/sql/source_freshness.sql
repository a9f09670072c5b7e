-- uses: check_hours
WITH newest AS (
    SELECT checked_at, 'station_status_raw' AS source_table, 2 AS warn_hours, 6 AS error_hours,
        (SELECT max(_ingested_at) FROM station_status_raw WHERE _ingested_at <= checked_at) AS newest_load
    FROM check_hours
    UNION ALL
    SELECT checked_at, 'catalog_loads', 36, 72,
        (SELECT max(_ingested_at) FROM catalog_loads WHERE _ingested_at <= checked_at)
    FROM check_hours
)
SELECT checked_at, source_table, newest_load, (epoch_us(checked_at) - epoch_us(newest_load)) // 1000000 AS age_seconds,
    CASE WHEN checked_at <= newest_load + to_hours(warn_hours) THEN 'pass'
        WHEN checked_at <= newest_load + to_hours(error_hours) THEN 'warn' ELSE 'error' END AS status
FROM newest
