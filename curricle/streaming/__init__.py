"""Structured Streaming jobs over landing folders.

Each job reads newly landed files with a declared schema, keeps its progress
in a checkpoint, and writes through ``foreachBatch`` with writes that are
idempotent per micro-batch id, so a replayed or restarted batch duplicates
nothing. Late rows are placed by fetch time: the keys a batch touches are
recomputed from the staged rows of their bucket.
"""
