WITH faults AS (
    SELECT DISTINCT station_id, captured_at
    FROM station_status_raw
    WHERE station_id IS NOT NULL AND 0 IN (is_installed, is_renting, is_returning)
), marked AS (
    SELECT *, captured_at >= lag(captured_at) OVER (PARTITION BY station_id ORDER BY captured_at)
        + INTERVAL 150 MINUTE AS opens
    FROM faults
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY captured_at) AS spell FROM marked
)
SELECT station_id, min(captured_at) AS started_at, max(captured_at) AS last_fault_at, count(*) AS faults
FROM numbered
GROUP BY station_id, spell
HAVING last_fault_at >= started_at + INTERVAL 6 HOUR
