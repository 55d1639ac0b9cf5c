"""Structured Streaming jobs over change feeds: validation, audit logs, counts and snapshots.

Every job reads a landing folder of Parquet files with ``readStream``, keeps its progress
in a checkpoint folder, and writes each micro-batch through ``foreachBatch`` into its own
commit folder, so a micro-batch replayed after a restart is written at most once.
"""
