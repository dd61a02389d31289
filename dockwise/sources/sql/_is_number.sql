coalesce(json_type($1) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
