"""DataFrame operators: framing, parsing, field rules, reconciliation, joins, views,
retention, calendars and run reports."""
