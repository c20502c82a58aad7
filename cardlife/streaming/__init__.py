"""Incremental jobs: raw rows arriving in batches, as a Structured Streaming source.

Each micro-batch is handled by ``foreachBatch``.  Its new clean rows and the
derived per-batch changes are written into partitions named by the batch id
with dynamic partition overwrite, and rows already stored are found by an
anti-join that leaves out the batch's own partition.  A batch that is run
again after a failure therefore recomputes and replaces exactly its own
output: restarts neither lose nor double-count rows.
"""
