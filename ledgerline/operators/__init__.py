"""Relational building blocks: filters, projections, joins, aggregates, sorts, merge."""
