"""DataFrame operators: per-row enrichers, joins and aggregates."""
