"""Structured Streaming jobs over N-Triples files that keep arriving.

New files land as Parquet tables of lines (``file, line_no, value,
file_modified``) in one landing folder. Each job reads that folder as a
stream, parses and assigns lines exactly as the batch ingest does, and keeps
its output current. Progress lives in a checkpoint folder, so a stopped job
restarts where it left off without reading a landing file twice: file sinks
are exactly-once through their commit log, and aggregate outputs are rewritten
whole from Spark's state store after every micro-batch.
"""
