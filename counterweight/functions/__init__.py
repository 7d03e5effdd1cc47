"""Column expressions and a few NumPy helpers that run on executors."""
