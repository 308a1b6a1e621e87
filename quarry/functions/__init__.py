"""Column expressions and small per-record helpers."""
