SELECT * FROM {{staged_readings}}
