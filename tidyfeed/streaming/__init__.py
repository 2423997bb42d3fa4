"""Continuous versions of the loading jobs, as Structured Streaming queries.

Each stream processes micro-batches with ``foreachBatch``: the batch is staged, its
new rows are found against everything already stored (the new-row check is the
idempotence key), and they are appended. Progress lives in the query's checkpoint;
if a batch is replayed after a failure, its rows are already stored and nothing is
added twice.
"""
