"""Structured Streaming versions of the counting, feed and watch jobs.

Every stream keeps its progress and state in a checkpoint folder, so a stop
and restart neither loses nor repeats input. Results are written per
micro-batch with ``foreachBatch`` in a way that a replayed micro-batch
rewrites instead of appending twice.
"""
