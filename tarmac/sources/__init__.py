"""Readers and writers: stored tables, raw landing files and versioned snapshots."""
