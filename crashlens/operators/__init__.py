"""DataFrame operators: staging, filters, joins and aggregations, dedupe, checks, audits."""
