"""Incremental conversion with Structured Streaming: shards are processed as
they arrive, with progress checkpointed so that a stopped job resumes
without losing or repeating a shard."""
