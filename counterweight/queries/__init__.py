"""Predefined jobs over a folder of lifestyle tables, each a function of ``(spark, data_dir)``.

Jobs that persist results write them to a new folder under ``spark.checkpoint.dir``. The ``*_sql``
modules provide DuckDB SQL reference implementations of the jobs with exact results, which the
tests compare against.
"""
