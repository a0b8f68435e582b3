"""Structured Streaming versions of the ingest and the running counts.

Export deliveries land as files in a folder; each job reads them with
``readStream``, keeps its progress (and any aggregation state) in a
checkpoint folder, and writes with an exactly-once sink, so a stopped job
restarted on the same checkpoint neither loses nor repeats a delivery.
"""
