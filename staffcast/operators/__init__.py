"""DataFrame-to-DataFrame operators of the panel jobs."""
