SELECT * FROM {{forecast_entries}}
