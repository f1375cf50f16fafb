"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a database folder and returns a ``DataStreamWriter`` that
checkpoints to that folder. The caller sets the trigger and starts the query.
"""
