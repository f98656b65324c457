"""DataFrame operators: current rows, joins, constraints, rankings, changes."""
