FROM {{audit_rows}}
