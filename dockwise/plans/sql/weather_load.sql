SELECT * FROM {{loaded_weather}}
