-- uses: catalog_listings
-- Within a version, the load number and the count of equal listings rise together.
WITH loads AS (
    SELECT captured_at, row_number() OVER in_order AS load_number, lead(captured_at) OVER in_order AS next_load
    FROM (SELECT DISTINCT captured_at FROM catalog_loads)
    WINDOW in_order AS (ORDER BY captured_at)
), numbered AS (
    SELECT *, load_number - row_number() OVER (PARTITION BY station_id, attributes ORDER BY captured_at) AS streak
    FROM catalog_listings JOIN loads USING (captured_at)
)
SELECT station_id, unnest(attributes), min(captured_at) AS valid_from, arg_max_null(next_load, captured_at) AS valid_to
FROM numbered
GROUP BY station_id, attributes, streak
