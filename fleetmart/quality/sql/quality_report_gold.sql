-- uses: dim_region dim_station fct_station_availability agg_system_hourly mart_station_health
-- uses: check_orphan_facts check_capacity
WITH counts(table_name, column_name, check_type, failures) AS (
    SELECT 'dim_region', unnest([
        ('region_id', 'not_null', count(*) - count(region_id)),
        ('region_name', 'not_null', count(*) - count(region_name)),
        ('region_id', 'unique', count(DISTINCT region_id) FILTER (copies > 1))
    ], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY region_id) AS copies FROM dim_region)
    UNION ALL
    SELECT 'dim_station', unnest([
        ('station_key', 'not_null', count(*) - count(station_key)),
        ('station_id', 'not_null', count(*) - count(station_id)),
        ('valid_from', 'not_null', count(*) - count(valid_from)),
        ('region_name', 'not_null', count(*) - count(region_name)),
        ('station_key', 'unique', count(DISTINCT station_key) FILTER (copies > 1)),
        ('station_id', 'open_versions', count(DISTINCT station_id) FILTER (open_versions > 1))
    ], recursive := true)
    FROM (
        SELECT *, count(*) OVER (PARTITION BY station_key) AS copies,
            count(*) FILTER (is_current) OVER (PARTITION BY station_id) AS open_versions
        FROM dim_station
    )
    UNION ALL
    SELECT 'fct_station_availability', unnest([
        ('captured_at', 'not_null', count(*) - count(captured_at)),
        ('station_id', 'not_null', count(*) - count(station_id)),
        ('station_key', 'not_null', count(*) - count(station_key)),
        ('station_id,captured_at', 'unique', count(DISTINCT (station_id, captured_at)) FILTER (copies > 1)),
        ('bike_fill_rate', 'range', count(*) FILTER (bike_fill_rate NOT BETWEEN 0 AND 1)),
        ('station_key', 'relationship',
            (SELECT count(*) FROM fct_station_availability ANTI JOIN dim_station USING (station_key))),
        ('station_key', 'orphan_facts', (SELECT count(*) FROM check_orphan_facts)),
        ('capacity', 'plausible_capacity', (SELECT count(*) FROM check_capacity))
    ], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY station_id, captured_at) AS copies FROM fct_station_availability)
    UNION ALL
    SELECT 'agg_system_hourly', unnest([
        ('hour_start', 'not_null', count(*) - count(hour_start)),
        ('region_name', 'not_null', count(*) - count(region_name)),
        ('hour_start,region_id', 'unique', count(DISTINCT (hour_start, region_id)) FILTER (copies > 1)),
        ('avg_fill_rate', 'range', count(*) FILTER (avg_fill_rate NOT BETWEEN 0 AND 1)),
        ('empty_rate', 'range', count(*) FILTER (empty_rate NOT BETWEEN 0 AND 1)),
        ('downtime_rate', 'range', count(*) FILTER (downtime_rate NOT BETWEEN 0 AND 1))
    ], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY hour_start, region_id) AS copies FROM agg_system_hourly)
    UNION ALL
    SELECT 'mart_station_health', unnest([
        ('station_id', 'not_null', count(*) - count(station_id)),
        ('station_name', 'not_null', count(*) - count(station_name)),
        ('health_status', 'not_null', count(*) - count(health_status)),
        ('is_chronic', 'not_null', count(*) - count(is_chronic)),
        ('station_id', 'unique', count(DISTINCT station_id) FILTER (copies > 1)),
        ('health_status', 'accepted_values', count(*) FILTER (health_status NOT IN (
            'CHRONIC_OUTAGE', 'CHRONICALLY_EMPTY', 'CHRONICALLY_FULL',
            'EPISODICALLY_EMPTY', 'EPISODICALLY_FULL', 'HEALTHY')))
    ], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY station_id) AS copies FROM mart_station_health)
)
SELECT table_name, column_name, check_type,
    if(check_type IN ('orphan_facts', 'plausible_capacity'), 'warn', 'error') AS severity,
    failures, if(failures = 0, 'pass', severity) AS status
FROM counts
