"""Runnable jobs.

Every job takes a Spark session and the folder holding the input tables
(``<name>.parquet`` each) and returns its result as a DataFrame. Jobs that
store tables write under the session's ``spark.checkpoint.dir``.
"""
