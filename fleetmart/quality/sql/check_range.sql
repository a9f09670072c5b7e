-- uses: rated_status
WITH bounds(column_name, low, high, always) AS (VALUES
    ('num_bikes_available', 0, NULL, true),
    ('num_docks_available', 0, NULL, true),
    ('total_docks', 1, 200, false),
    ('report_lag_seconds', -60, 86400, false),
    ('bike_fill_rate', 0, 1, false)
), cells AS (
    UNPIVOT rated_status ON num_bikes_available, num_docks_available, total_docks, report_lag_seconds, bike_fill_rate
    INTO NAME column_name VALUE bad_value
)
SELECT station_id, captured_at, column_name, bad_value,
    if(column_name = 'report_lag_seconds', 'warn', 'error') AS severity
FROM cells JOIN bounds USING (column_name)
WHERE (always OR is_operational) AND bad_value NOT BETWEEN low AND high
