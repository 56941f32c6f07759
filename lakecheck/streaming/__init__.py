"""Structured Streaming of appended sales into the partitioned gold table, with
checkpointed progress and replay-safe micro-batch writes."""
