"""Column expressions and small per-row helpers used inside the operators."""
