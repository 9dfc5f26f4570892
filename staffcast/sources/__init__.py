"""Declared schemas, table readers and CSV export of the panel jobs."""
