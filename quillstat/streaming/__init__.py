"""Streaming and incremental forms of the analyses.

Inputs arrive as files in a folder (one batch per file, in file order) and are read with
Structured Streaming. What has been seen is Spark's streaming state; each micro-batch appends the
rows it changed to a result table, of which the latest row per key counts. A restart resumes from
the streaming checkpoint, and a micro-batch that runs twice changes nothing.
"""
