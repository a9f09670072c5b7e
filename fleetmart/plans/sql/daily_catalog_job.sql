-- uses: polled_catalog
WITH catalog_loads AS (FROM polled_catalog WHERE feed = 'station_information'),
    system_regions_raw AS (FROM polled_catalog WHERE feed = 'system_regions')
FROM ({dim_station})
