SELECT station_id, count(*) - count(valid_to) AS open_versions
FROM station_versions
GROUP BY ALL
HAVING open_versions > 1
