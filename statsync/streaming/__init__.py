"""Structured Streaming jobs: the batch jobs run incrementally as input arrives.

Every job keeps a checkpoint, so after a stop it resumes with the input it has
not processed yet, and writes its output so that a replayed micro-batch
changes nothing.
"""
