"""Structured Streaming jobs over result deliveries.

Deliveries are read with Spark's file stream source and applied per
micro-batch with `foreachBatch`.  Every batch step is either idempotent (the
upsert keeps the latest LoadedAt per ID) or written once per batch id before
the state it depends on changes, so a restart that replays the last batch
neither loses nor doubles anything.
"""
