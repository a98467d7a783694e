"""Incremental daily counters over raw rows arriving as a stream."""
