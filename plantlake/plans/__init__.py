"""Batch jobs, organized by domain.

Each module has two kinds of function. Transformations take and return DataFrames, so they work on both
raw tables and persisted outputs. Jobs take ``(spark, input_dir)``, read the raw tables, and return
their result; those that write tables also take an ``output_dir``.
"""
