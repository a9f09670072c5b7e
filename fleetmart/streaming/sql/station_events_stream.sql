FROM ({station_events})
