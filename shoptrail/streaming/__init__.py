"""Structured Streaming jobs that keep tables up to date and recover after restarts.

Watermarks are opt-in, so late rows are not dropped by default. Mergeable aggregates are kept in
Spark's state store. History that grows with event volume is kept in the job's own output, from
which each micro-batch reads only the date partitions it needs.
"""
