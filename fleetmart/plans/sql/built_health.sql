-- uses: mart_station_health quality_report_silver quality_report_gold
-- The health mart if a build would get as far as writing it, else no rows.
SELECT *
FROM mart_station_health
WHERE EXISTS (FROM catalog_loads) AND NOT EXISTS (
    FROM (FROM quality_report_silver UNION ALL FROM quality_report_gold)
    WHERE status = 'error'
        AND table_name IN ('silver_station_status', 'dim_region', 'dim_station', 'fct_station_availability')
)
