"""Structured Streaming jobs with checkpointed, exactly-once restarts."""
