-- uses: refresh_runs rows_taken
WITH all_loads AS (FROM catalog_loads)
FROM (WITH this_run AS (FROM refresh_runs WHERE run = 1) FROM ({facts_of_run}))
UNION ALL
FROM (WITH this_run AS (FROM refresh_runs WHERE run = 2) FROM ({facts_of_run}))
UNION ALL
FROM (WITH this_run AS (FROM refresh_runs WHERE run = 3) FROM ({facts_of_run}))
