"""Structured Streaming jobs that incrementally update stored tables.

Every job can be stopped at any point and restarted on the same store. Writes are idempotent, so
replaying a micro-batch neither loses nor double-counts rows.
"""
