"""Predefined plans: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the Parquet tables described in :mod:`tillstar.sources.tables`. Plans that
persist data write to a new directory under ``spark.checkpoint.dir`` unless ``output`` is given.
The ``*_sql`` modules provide independent reference queries in plain DuckDB SQL, which the tests
compare the results against.
"""
