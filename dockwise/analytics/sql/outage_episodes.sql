FROM {{outages}}
