-- uses: silver_station_status station_events
WITH counts(table_name, column_name, check_type, failures) AS (
    SELECT 'silver_station_status', unnest([
        ('station_id', 'not_null', count(*) - count(station_id)),
        ('captured_at', 'not_null', count(*) - count(captured_at)),
        ('num_bikes_available', 'not_null', count(*) - count(num_bikes_available)),
        ('num_docks_available', 'not_null', count(*) - count(num_docks_available)),
        ('is_operational', 'not_null', count(*) - count(is_operational)),
        ('num_bikes_available', 'range', count(*) FILTER (num_bikes_available < 0)),
        ('num_docks_available', 'range', count(*) FILTER (num_docks_available < 0)),
        ('total_docks', 'range', count(*) FILTER (is_operational AND total_docks NOT BETWEEN 1 AND 200)),
        ('report_lag_seconds', 'range',
            count(*) FILTER (is_operational AND report_lag_seconds NOT BETWEEN -60 AND 86400)),
        ('station_id,captured_at', 'unique', count(DISTINCT (station_id, captured_at)) FILTER (copies > 1)),
        ('_rescued_data', 'schema_drift', count(_rescued_data))
    ], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY station_id, captured_at) AS copies FROM silver_station_status)
    UNION ALL
    SELECT 'silver_station_events', unnest([
        ('station_id', 'not_null', count(*) - count(station_id)),
        ('captured_at', 'not_null', count(*) - count(captured_at)),
        ('event_type', 'not_null', count(*) - count(event_type)),
        ('event_type', 'accepted_values', count(*) FILTER (
            event_type NOT IN ('OUT_OF_SERVICE', 'DISABLED', 'NOT_RENTING', 'NOT_RETURNING', 'NO_BIKES', 'NO_DOCKS')))
    ], recursive := true)
    FROM station_events
)
SELECT table_name, column_name, check_type, if(column_name = 'report_lag_seconds', 'warn', 'error') AS severity,
    failures, if(failures = 0, 'pass', severity) AS status
FROM counts
