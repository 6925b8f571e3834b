"""Named batch queries over a folder of tables.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``<tables_dir>/<name>.parquet`` and returns a lazy
DataFrame.  Queries that run a streaming job or write a table use the
session's ``spark.checkpoint.dir`` for their working files.
"""
