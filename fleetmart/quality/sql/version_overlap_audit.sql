WITH sound AS (
    SELECT station_id, valid_from, coalesce(valid_to, 'infinity') AS until
    FROM station_versions
    WHERE station_id IS NOT NULL AND until > valid_from
), bounds AS (
    SELECT DISTINCT station_id, unnest([valid_from, until]) AS moment FROM sound
), counted AS (
    SELECT *, (
        SELECT count(*) FROM sound WHERE station_id = bounds.station_id AND valid_from <= moment AND moment < until
    ) AS versions
    FROM bounds
    WHERE isfinite(moment)
), changes AS (
    FROM counted QUALIFY versions IS DISTINCT FROM lag(versions) OVER (PARTITION BY station_id ORDER BY moment)
)
SELECT station_id, moment AS period_start, lead(moment) OVER (PARTITION BY station_id ORDER BY moment) AS period_end,
    versions, if(versions = 0, 'GAP', 'OVERLAP') AS problem
FROM changes
QUALIFY versions > 1 OR versions = 0 AND period_end IS NOT NULL
