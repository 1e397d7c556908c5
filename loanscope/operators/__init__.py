"""Reusable table operators: current book, joins, measures, ranking, as-of lookup."""
