if(json_type($1) = 'DOUBLE', regexp_replace($1 ->> '$', '\.0$', ''), $1 ->> '$')
