"""Runnable jobs.  Each takes a SparkSession and the folder holding the
stored tables, reads what it needs and returns its result DataFrame."""
