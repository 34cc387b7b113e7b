"""Structured Streaming jobs that atomically commit each micro-batch's output and state to a store."""
