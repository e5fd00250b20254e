"""Predefined jobs over a directory of input tables, each called as ``job(spark, data_dir)``.

Jobs never modify ``data_dir``. Jobs that write data take ``output_dir``, the data lake root, which
defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module reimplements its
sibling module in DuckDB SQL, as an independent check of the results.
"""
