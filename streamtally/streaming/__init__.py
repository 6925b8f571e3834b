"""Checkpointed Structured Streaming jobs and helpers to run them."""
