"""Predefined batch queries and jobs for the payment, account and advertising datasets.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``<name>_sql`` module holds DuckDB reference queries for the results of ``<name>`` that can be
expressed in SQL. The tests compare the two implementations.
"""
