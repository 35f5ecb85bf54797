"""Predefined reports and loads. Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a feed directory. Plans that name this parameter ``source`` also accept a ``Store``. A plan runs
operators and jobs on the data with example settings, exposed as keyword arguments; the CLI takes its own dates,
groups and strategy tags. Plans that write data use a new scratch directory under ``spark.checkpoint.dir`` and
return the output read back from it. Call the jobs directly to choose the output location.

Each module has a companion ``<module>_sql`` with equivalent queries in plain DuckDB SQL. The tests compare the
plans' results against those queries.
"""
