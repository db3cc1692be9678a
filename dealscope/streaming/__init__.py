"""Structured Streaming jobs: export ingest, request scoring, reply counts, area labels.

Each job reads its table as a stream of Parquet files, processes micro-batches
with the same operators as the batch jobs and writes every batch into its own
``batch=<id>`` folder through ``foreachBatch``.  Progress and operator state
live in a checkpoint folder under the shared work folder; a batch that is
replayed after a failure rewrites exactly its own folder, so restarts neither
lose nor repeat output.
"""
