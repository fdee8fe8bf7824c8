"""Structured Streaming jobs that incrementally update stored tables.

Returns and backfills arrive months late and must still count, so there are no watermarks. Each job keeps its
state in a stored table and applies a record only if it is newer than the stored version. This makes
the result independent of batch boundaries and arrival order, and makes batch replays idempotent.
"""
