FROM ({agg_system_hourly})
