"""Predefined queries that run the jobs on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``, runs its job end to end, writes under the session's
``spark.checkpoint.dir``, and reads back the output. The queries also serve as usage examples. The
``*_sql`` modules contain the equivalent DuckDB SQL, which the tests use for expected results.
"""
