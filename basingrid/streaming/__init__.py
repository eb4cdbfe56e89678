"""Structured Streaming jobs over archive deliveries landing in a folder.

Each job reads Parquet files from a landing folder with ``readStream``
(one delivery per file, oldest first) and keeps its result tables exact
across restarts: state lives in the checkpoint folder, and every
``foreachBatch`` write is keyed by batch id or rewrites whole partitions,
so a replayed batch changes nothing.
"""
