-- uses: catalog_listings
-- The stored history after the newest load, under the `policy` of the including query.
WITH clock AS (
    SELECT max(captured_at) AS as_of FROM catalog_loads
), listed AS (
    SELECT station_id, attributes, as_of FROM catalog_listings JOIN clock ON captured_at = as_of
), judged AS (
    SELECT stored.* EXCLUDE (captured_at, _ingested_at, valid_to),
        CASE WHEN valid_to IS NULL AND valid_from < as_of
            AND (close_missing OR station_id IN (SELECT station_id FROM listed)) AND NOT EXISTS (
            FROM listed
            WHERE listed.station_id = stored.station_id AND attributes IS NOT DISTINCT FROM
                struct_pack(station_name, short_name, latitude, longitude, capacity, region_id, station_type, has_kiosk)
        ) THEN as_of ELSE valid_to END AS valid_to
    FROM station_versions AS stored, clock, policy
)
FROM judged
UNION ALL
SELECT station_id, unnest(attributes), as_of, NULL
FROM listed ANTI JOIN (FROM judged WHERE valid_to IS NULL) USING (station_id)
