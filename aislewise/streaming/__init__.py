"""Structured Streaming jobs that incrementally update a stored result.

Each ``start_*`` function takes a streaming DataFrame and a lake, and returns the running query. By
default the query processes all available data and stops; pass ``every`` to keep it running. A job
resumes from its checkpoint in the lake, and batch writes are idempotent.
"""
