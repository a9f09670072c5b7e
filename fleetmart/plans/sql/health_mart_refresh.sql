-- uses: fct_availability_refresh
WITH seen AS (FROM catalog_loads WHERE _ingested_at <= (SELECT max(_ingested_at) FROM station_status_raw)),
    dim_station AS (WITH catalog_loads AS (FROM seen) FROM ({dim_station})),
    fct_station_availability AS (FROM fct_availability_refresh)
FROM ({health_of_facts})
