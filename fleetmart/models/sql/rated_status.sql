-- uses: silver_station_status
-- Scaling before the division keeps a half exact, and halves are rounded away from zero.
SELECT *, CASE WHEN is_operational AND total_docks > 0
    THEN round(num_bikes_available * 1e4 / total_docks) / 1e4 END AS bike_fill_rate
FROM silver_station_status
