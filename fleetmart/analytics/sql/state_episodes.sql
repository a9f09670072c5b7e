-- uses: labelled_status
WITH linked AS (
    SELECT station_id, captured_at, station_state,
        lead(captured_at) OVER in_order <= captured_at + INTERVAL 150 MINUTE AS is_followed,
        if(is_followed, lead(captured_at) OVER in_order, NULL) AS next_at,
        if(is_followed, lead(station_state) OVER in_order, NULL) AS following
    FROM labelled_status
    WINDOW in_order AS (PARTITION BY station_id ORDER BY captured_at)
), numbered AS (
    SELECT *, count(*) FILTER (following IS DISTINCT FROM station_state)
        OVER (PARTITION BY station_id ORDER BY captured_at DESC) AS episode
    FROM linked
)
SELECT station_id, station_state AS event_type, min(captured_at) AS started_at, max(captured_at) AS last_seen_at,
    count(*) AS observations, arg_max_null(next_at, captured_at) AS ended_at,
    arg_max_null(following, captured_at) AS next_state
FROM numbered
WHERE station_state <> 'NORMAL'
GROUP BY station_id, station_state, episode
