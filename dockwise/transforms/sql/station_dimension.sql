SELECT * FROM {{first_attributes}}
