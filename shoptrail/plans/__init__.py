"""Batch jobs that orchestrate the read, validation and write steps.

Each job processes any number of days in the same set of Spark jobs and is safe to rerun.
"""
