"""Structured Streaming jobs that incrementally update tables as files arrive.

Each ``start_*`` function takes streaming DataFrames and a lake and returns the running query. The
query processes all available data and stops, or keeps running if ``every`` sets a trigger interval.
Checkpoints and state are stored in the lake, and every write is either keyed by micro-batch ID or
idempotent, so a job can restart after a stop or failure without losing or duplicating rows.

A micro-batch never rewrites a table that grows with the data. Call ``compact_if_due`` on such a
table between runs of its query, as the jobs do.
"""
