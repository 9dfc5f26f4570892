"""Column expressions shared by the panel jobs."""
