"""Incremental versions of the jobs over Structured Streaming.

Logins are read from a folder of Parquet files in arrival order; no row is
ever dropped for lateness (no watermark) except in the hourly windowed job,
whose windows close after a stated allowance.  Progress lives in a
checkpoint folder, so a stopped job resumes where it stopped: offsets and
aggregation state are committed per micro-batch, and every sink here is
idempotent per batch id, so a batch replayed after a failure rewrites the
same output instead of adding to it.
"""
