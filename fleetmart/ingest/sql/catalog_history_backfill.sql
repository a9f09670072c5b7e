-- uses: flatten_catalog
WITH catalog_loads AS (FROM flatten_catalog)
FROM ({snap_station_information})
