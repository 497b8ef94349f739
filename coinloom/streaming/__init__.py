"""Streaming jobs that update tables incrementally without dropping late data.

Spark's state store holds only aggregates, bounded by the number of labels and time windows.
Per-record state is kept in Parquet tables instead. Every sink is keyed by batch ID, so a batch
replayed after a restart overwrites its previous attempt.
"""
