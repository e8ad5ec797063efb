"""Runnable jobs: each takes a Spark session and a dataset root, reads the
tables it needs with their declared schema, runs operators, writes what the
job must write, and returns its result DataFrame."""
