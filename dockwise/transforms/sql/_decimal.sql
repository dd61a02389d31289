CASE WHEN regexp_full_match($1, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
     THEN try_cast($1 AS double) END
