"""Column expressions, and the two small numpy routines that run inside tasks."""
