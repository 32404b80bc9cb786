"""Readers of block files, shard lines, object listings and the work queue."""
