"""Structured Streaming jobs over the customer feed and the engagement log.

Every job keeps its state in a checkpoint folder and writes each micro-batch
with ``foreachBatch`` into a new attempt folder of its batch id, then commits
it. Readers take the latest committed attempt per batch, so a batch replayed
after a failure supersedes its earlier attempt instead of adding to it; with
the checkpointed source offsets and state this gives exactly-once results
across restarts, without deleting anything.
"""
