"""Structured Streaming jobs with checkpointed progress and outputs that a retried micro-batch rewrites in place."""
