SELECT md5(station_id || '-' || timezone('UTC', valid_from)::VARCHAR) AS station_key, station_id,
    count(*) AS occurrences
FROM station_versions
WHERE station_id IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
