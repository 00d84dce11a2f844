"""Structured Streaming versions of the refresh: incremental ingest, silver, gold and audits.

Every query is checkpointed and runs with ``trigger(availableNow=True)``: it takes
what has arrived, stops, and the next start resumes from the checkpoint.  Sinks
written from ``foreachBatch`` store each micro-batch under its batch id with
overwrite, so a replayed batch replaces its own output instead of adding to it.
"""
