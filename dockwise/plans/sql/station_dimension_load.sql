SELECT * FROM {{loaded_stations}}
