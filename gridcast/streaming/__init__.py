"""Structured Streaming jobs that run the batch logic per micro-batch with checkpoints."""
