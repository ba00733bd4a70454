"""Structured Streaming versions of ingestion, refinement and metrics.

Sinks are written per micro-batch into folders named by batch id, so a
micro-batch replayed after a failure overwrites its own output instead of
appending twice (exactly-once with the query's checkpoint).
"""
