CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d') AND $1 >= '0001'
     THEN try_strptime($1, '%Y-%m-%dT%H:%M') END
