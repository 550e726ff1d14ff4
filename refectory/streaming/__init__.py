"""Structured Streaming versions of rating and log monitoring.

Each stream reads files as they land (``readStream``), keeps exactly-once progress
in a checkpoint folder and writes each micro-batch under its batch id, so a batch
that is re-run after a failure replaces its own output instead of doubling it.
"""
