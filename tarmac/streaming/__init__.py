"""Structured Streaming jobs over flight deliveries and landing feed files.

Every job reads a streaming DataFrame, keeps its progress in a checkpoint
folder, and writes to an output that survives restarts: Spark's file sink
(exactly-once through its commit log) for appends, and numbered snapshot
versions (one per batch id, so a replayed batch is recognised and skipped)
for tables that are replaced or merged.
"""
