"""Structured Streaming jobs: micro-batches written replay-safely, restartable from checkpoints."""
