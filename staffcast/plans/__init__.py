"""End-to-end jobs composed from the operators.

Each job reads the raw tables from a folder, builds one lazy plan and, where
the job says so, writes its tables under a fresh run folder inside the
shared checkpoint folder.
"""
