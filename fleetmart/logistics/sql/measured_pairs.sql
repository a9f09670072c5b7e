-- The `pairs` of the including query, with the distance between their points `one` and `other`.
SELECT *, 2 * 6371000 * asin(least(1, sqrt(
    sin(radians(other.latitude - one.latitude) / 2) ^ 2
    + cos(radians(one.latitude)) * cos(radians(other.latitude)) * sin(radians(other.longitude - one.longitude) / 2) ^ 2
))) AS distance_m
FROM pairs
