-- The facts that the run in `this_run` was the last to write, from the including query's `rows_taken` and `all_loads`.
WITH station_status_raw AS (SELECT * EXCLUDE (run) FROM rows_taken SEMI JOIN this_run USING (run)),
    catalog_loads AS (FROM all_loads SEMI JOIN this_run ON _ingested_at <= clock)
FROM ({fct_station_availability})
