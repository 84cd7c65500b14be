"""Structured Streaming versions of the repeating jobs.

Each stream reads a table folder with the file source, so new files are
picked up as they land, keeps its progress in a checkpoint folder, and
writes every micro-batch's output into a folder named after the batch id
with overwrite: a batch replayed after a failure rewrites the same files,
so nothing is counted or inserted twice.
"""
