"""Structured Streaming jobs over delivered lines.

The jobs read tables or folders of JSON lines as file streams, each file once,
and parse lines with the same expressions as the batch jobs.
"""
