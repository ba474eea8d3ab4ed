"""Column expressions and other small helpers shared by the operators."""
