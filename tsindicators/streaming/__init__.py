"""Structured Streaming jobs over landed responses and observations.

Every job reads a file stream, keeps its progress in a checkpoint folder on
shared storage, and writes each micro-batch into its own ``batch=<id>``
folder with overwrite, so a batch replayed after a failure rewrites the
same output instead of duplicating it. ``trigger(availableNow=True)``
processes what has landed, then stops; the same code runs continuously with
a processing-time trigger.
"""
