"""Column expressions for day labels, keys, run windows and tolerances."""
