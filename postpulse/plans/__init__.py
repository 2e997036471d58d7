"""Predefined jobs that run on a data directory, with one subpackage per domain.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``.sql`` file next to the jobs is a DuckDB reference query for the job with the same name.
"""
