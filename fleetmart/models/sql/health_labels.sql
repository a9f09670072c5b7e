-- The health label of each row of the `rates` that the including query defines.
SELECT *, CASE
    WHEN downtime_rate >= 0.5 THEN 'CHRONIC_OUTAGE'
    WHEN empty_rate >= 0.5 THEN 'CHRONICALLY_EMPTY'
    WHEN full_rate >= 0.5 THEN 'CHRONICALLY_FULL'
    WHEN empty_rate >= 0.15 THEN 'EPISODICALLY_EMPTY'
    WHEN full_rate >= 0.15 THEN 'EPISODICALLY_FULL'
    ELSE 'HEALTHY'
END AS health_status
FROM rates
