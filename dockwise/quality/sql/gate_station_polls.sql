SELECT * FROM {{poll_verdicts}}
