"""Column expressions: parsing, exact arithmetic, time buckets and lifecycle rules."""
