"""Column expressions and small NumPy helpers shared by Arrow tasks."""
