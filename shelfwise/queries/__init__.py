"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of the Parquet tables described in ``inputs``. Queries write any output
to a scratch directory; call the jobs in ``shelfwise.plans`` to choose the output path.
The ``*_sql`` modules provide DuckDB reference SQL for many of the queries, for use in tests.
"""
