-- uses: fct_station_availability dim_station
FROM ({health_of_facts})
