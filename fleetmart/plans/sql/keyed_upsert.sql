-- uses: silver_station_status
WITH sides AS (
    SELECT station_id, captured_at, _ingested_at > max(_ingested_at) OVER () - INTERVAL 24 HOUR AS is_update
    FROM station_status_raw
), actions AS (
    SELECT station_id, captured_at,
        CASE WHEN NOT bool_or(is_update) THEN 'kept' WHEN bool_and(is_update) THEN 'inserted'
            ELSE 'updated' END AS action
    FROM sides
    GROUP BY ALL
)
SELECT status.*, action AS merge_action
FROM silver_station_status AS status JOIN actions
    ON status.station_id IS NOT DISTINCT FROM actions.station_id AND status.captured_at = actions.captured_at
