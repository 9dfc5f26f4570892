"""Structured Streaming jobs over loads of hiring requests and activity.

Loads arrive as files in a landing folder, oldest first.  Each job keeps
its progress in a checkpoint folder, so a restart neither loses nor
double-counts a load, and writes each micro-batch under its batch id with
save mode ``ignore``: a batch replayed after a failure finds its output
already there and leaves it unchanged.
"""
