"""DataFrame operators: filters, updates and deletes with SQL semantics, deduplication and ranking, region rules, joins."""
