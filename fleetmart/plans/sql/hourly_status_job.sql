-- uses: polled_catalog landed_documents
WITH catalog_loads AS (FROM polled_catalog WHERE feed = 'station_information'),
    system_regions_raw AS (FROM polled_catalog WHERE feed = 'system_regions'),
    status_files AS (FROM landed_documents WHERE feed = 'station_status'),
    station_status_raw AS (
        SELECT * EXCLUDE (is_rescued), if(is_rescued, 'drift', NULL) AS _rescued_data, captured_at AS _ingested_at
        FROM ({flatten_status})
    ),
    earlier AS (
        FROM station_status_raw
        WHERE captured_at < (SELECT max(captured_at) FROM feed_polls WHERE feed = 'station_status')
    ),
    runs AS (
        SELECT *, 1 AS run FROM (WITH station_status_raw AS (FROM earlier) FROM ({built_health}))
        UNION ALL
        SELECT *, 2 FROM ({built_health})
    )
SELECT * EXCLUDE (run) FROM runs QUALIFY run = max(run) OVER ()
