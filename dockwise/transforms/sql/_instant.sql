CASE WHEN regexp_full_match(
              $1, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
          AND $1 >= '0001'
     THEN try_cast($1 || if(regexp_matches($1, ':\d\d[.\d]*[Z+-]'), '', 'Z') AS timestamptz) END
