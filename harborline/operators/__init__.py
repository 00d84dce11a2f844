"""Schema-independent DataFrame operators: quality rules, joins, aggregates, scoring,
sampling, KPIs, text generation and retrieval."""
