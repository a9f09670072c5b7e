WITH loads AS (
    SELECT _ingested_at,
        max(max(captured_at)) OVER (ORDER BY _ingested_at ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS high_water
    FROM station_status_raw
    GROUP BY _ingested_at
), delays AS (
    SELECT _ingested_at, high_water, epoch_us(high_water) - epoch_us(captured_at) AS behind
    FROM station_status_raw JOIN loads USING (_ingested_at)
)
SELECT _ingested_at AS loaded_at, high_water,
    count(*) FILTER (behind IS NULL OR behind < 0) AS on_time_rows,
    count(*) FILTER (behind >= 0 AND behind < 3 * 3600e6) AS absorbed_rows,
    count(*) FILTER (behind >= 3 * 3600e6) AS missed_rows,
    max(behind) FILTER (behind >= 0) // 1000000 AS max_behind_seconds
FROM delays
GROUP BY ALL
