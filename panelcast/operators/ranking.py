"""Exact global ranks without moving all rows into one task.

Rows are range-partitioned by the sort key and checkpointed, so the range
boundaries are fixed; each partition ranks its own rows, and the sizes of the
partitions before it (a table with one row per partition) give its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.session import materialize


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: 1..n by ``order`` (which must be a total order), gap-free."""
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # one row per partition: this window is over at most n rows
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (ranged.withColumn("_local", local)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
