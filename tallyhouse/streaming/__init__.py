"""Structured Streaming jobs.

A scan can redeliver or correct a document arbitrarily late, so no watermark is safe, and a state
store would have to retain every key indefinitely. State is therefore kept in tables: each
micro-batch writes its changes to them idempotently as deltas.
"""
