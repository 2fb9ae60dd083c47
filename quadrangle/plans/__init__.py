"""Batch jobs, organised by domain.

A job takes ``(spark, data_dir, **options)``, reads its extracts from ``data_dir`` and returns a DataFrame. Jobs
that write tables also take ``output_dir``. Shared transformations take DataFrames, so they also work on
data from a database or from the remote service.
"""
