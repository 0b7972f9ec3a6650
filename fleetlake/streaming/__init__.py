"""Micro-batch jobs: the batch transforms wrapped in ``foreachBatch``.

Every stream is checkpointed, so a restart resumes after the last committed
batch, and every batch writes under its own batch id, so a retried batch
replaces its own output instead of appending it twice.
"""
