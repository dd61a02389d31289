SELECT * FROM {{loaded_history}}
