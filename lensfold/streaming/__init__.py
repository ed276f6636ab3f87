"""Incremental versions of the jobs, as checkpointed Structured Streaming queries."""
