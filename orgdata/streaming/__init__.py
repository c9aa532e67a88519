"""Structured Streaming jobs that process available data, stop, and resume from their checkpoints.

The jobs use no watermarks, so late data is never dropped. Results are written to committed tables
that record the last processed batch ID, which makes batch replays idempotent.
"""
