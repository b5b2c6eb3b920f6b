"""Predefined jobs that read from a data directory (see ``changefold.sources.tables``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``output_dir``, which defaults to temporary storage kept for the lifetime of the application.

Each ``<JOB>_SQL`` constant is an equivalent DuckDB reference query, written for clarity rather than
scale. It documents the job, and the tests compare the two results.
"""
