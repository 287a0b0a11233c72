"""Structured Streaming jobs, sinks, triggers and checkpoints."""
