WITH policy(close_missing) AS (VALUES (true))
FROM ({applied_load})
