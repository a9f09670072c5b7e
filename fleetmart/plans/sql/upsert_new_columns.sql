-- uses: keyed_upsert
SELECT * EXCLUDE (merge_action),
    CASE WHEN merge_action <> 'kept' AND try(json_type(_rescued_data, '$.num_scooters_available')) LIKE '%BIGINT'
        THEN try_cast(_rescued_data ->> 'num_scooters_available' AS BIGINT) END AS num_scooters_available
FROM keyed_upsert
