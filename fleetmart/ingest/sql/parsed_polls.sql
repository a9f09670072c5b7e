-- Each poll with whether its payload is a JSON object, and the name and size of its collection.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS response FROM feed_polls
), keyed AS (
    SELECT *, coalesce(json_type(response) = 'OBJECT', false) AS is_valid,
        [name FOR name IN ['stations', 'regions', 'bikes', 'alerts', 'plans']
            IF json_type(response, '$.data.' || name) = 'ARRAY'][1] AS record_key
    FROM parsed
)
SELECT *, coalesce(json_array_length(response, '$.data.' || record_key), 0)::BIGINT AS record_count
FROM keyed
