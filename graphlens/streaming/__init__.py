"""Structured Streaming jobs: incremental ingest of changes and request answering.

Every job reads a folder of delivery files as a stream, keeps its progress in a
checkpoint folder, and writes idempotently: a micro-batch replayed after a failure
overwrites its own output folder (``epoch=N``) instead of appending again. Tables
kept current by a stream are logs of per-micro-batch upserts; the ``read_*``
helpers collapse them to the current rows.
"""
