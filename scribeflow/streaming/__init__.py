"""Structured Streaming versions of the catalog, caption and chunk stages.

Each reads Parquet files arriving in a folder, keeps what must be remembered
across batches in Spark's checkpointed state (or in the stored table itself),
and upserts every micro-batch into a KeyedTable inside ``foreachBatch``.  A
retried batch rewrites the same rows, so the stored result is exactly-once
and a restart from the checkpoint gives the same table.
"""
