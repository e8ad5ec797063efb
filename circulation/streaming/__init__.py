"""Structured Streaming jobs over the loan change feed and arriving loans.

Every job writes through `foreachBatch` into folders keyed by micro-batch
id and overwrites only its own batch folder, so a batch that is retried
after a failure rewrites the same output instead of duplicating it. State
lives in the checkpoint, so a restarted query continues where it stopped.
"""
