"""Structured Streaming versions of ingestion, attribution, sessions and revenue.

Every job reads its input as a stream of files landing in a folder (in
arrival order), keeps its progress in a checkpoint folder so that a stopped
job resumes without losing or repeating rows, and writes to a table whose
final contents equal the batch report over the same input.
"""
