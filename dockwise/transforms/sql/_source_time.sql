CASE WHEN regexp_full_match($1, '\d{1,10}') THEN to_timestamp(try_cast($1 AS bigint))
     ELSE {{instant($1)}} END
