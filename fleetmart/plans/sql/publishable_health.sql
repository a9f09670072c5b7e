-- uses: mart_station_health quality_report_gold
-- The health mart if no check on the gold models errs, else no rows.
SELECT * FROM mart_station_health WHERE NOT EXISTS (FROM quality_report_gold WHERE status = 'error')
