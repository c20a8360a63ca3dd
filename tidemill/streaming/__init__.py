"""Structured Streaming versions of the jobs.

Every stream keeps its progress in a checkpoint folder and writes through ``foreachBatch``
or a file sink in a way that is safe to replay: a restarted query re-runs at most its last
uncommitted micro-batch, and applying that batch again leaves the output unchanged.
"""
