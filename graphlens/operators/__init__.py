"""Graph operators: statistics, joins, ordering and iterative algorithms."""
