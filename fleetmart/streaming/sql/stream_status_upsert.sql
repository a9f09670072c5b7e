FROM ({silver_station_status})
