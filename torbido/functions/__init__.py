"""Column expressions: names, times, numbers, hashing and predictions."""
