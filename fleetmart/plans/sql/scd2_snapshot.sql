WITH policy(close_missing) AS (VALUES (false))
FROM ({applied_load})
