"""Structured Streaming jobs that process tables incrementally and resume from checkpoints."""
