"""Batch jobs: each takes a session and a folder of log tables and returns a DataFrame, writing its outputs on the way."""
