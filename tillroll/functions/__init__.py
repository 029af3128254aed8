"""Column expressions and fixed lookups used by the jobs."""
