-- uses: landed_documents
-- Every station capture in the polls, and the newest region capture.
WITH catalog_files AS (FROM landed_documents WHERE feed IN ('station_information', 'system_regions'))
SELECT 'station_information' AS feed, *, captured_at AS _ingested_at FROM ({flatten_catalog})
UNION ALL BY NAME
SELECT *, captured_at AS _ingested_at FROM ({catalog_refresh}) WHERE feed = 'system_regions'
