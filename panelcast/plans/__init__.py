"""Whole jobs: each reads the input tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
dataset per input table. Jobs that must persist output write write-once
snapshots below the shared folder named by ``spark.checkpoint.dir``.
"""
