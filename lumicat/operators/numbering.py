"""Number rows within groups without sending a whole group to one task.

A window partitioned by the group key puts every row of a hot group (one
content copied into every folder) into a single task. Instead the rows are
range-partitioned on (group, order), which splits a hot group across
several partitions; each partition counts its rows per group, a small
running sum turns those counts into offsets, and each piece numbers its own
rows from its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lumicat.session import cut_lineage


def number_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  name: str = "seq", start: int = 0) -> DataFrame:
    """Add ``name``: ``start`` + the 0-based position of each row within its
    group, ordered by ``order_cols`` (which must be unique within a group)."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialized so that partition ids stay fixed for the two uses below.
    ranged = cut_lineage(
        df.repartitionByRange(parts, *group_cols, *order_cols)
        .withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group_cols,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part", *group_cols).orderBy(*order_cols)
    numbered = ranged.join(offsets, ["_part", *group_cols]).withColumn(
        name, (F.row_number().over(within) - 1 + F.col("_offset") + start).cast("int"))
    return numbered.drop("_part", "_offset")
