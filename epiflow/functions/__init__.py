"""Column expressions and small row helpers shared by all jobs."""
