"""Runnable queries: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the stored tables as ``<name>.parquet``.  Queries pin the
session time zone to UTC so dates, hours and buckets are UTC everywhere.
"""
