"""Column expressions and per-row helpers used inside the jobs."""
