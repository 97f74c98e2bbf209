"""Structured Streaming jobs.

Every job reads a streaming DataFrame, processes each micro-batch with
``foreachBatch`` and writes results keyed by the batch id, so a batch that
Spark replays after a failure overwrites its own earlier output instead of
adding to it.  Progress lives in the query's checkpoint folder, so a
stopped job resumes where it left off.
"""
