coalesce(try_cast(trunc({{decimal($1)}}) AS integer), 0)
