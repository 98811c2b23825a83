"""Helpers the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lumicat.session import ensure_checkpoint_dir, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder; any path Spark can read will do. Makes
    sure that Python workers can import the operators' code."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Tables stored since the innermost ``written_alone`` began.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet below the shared checkpoint folder and read
    back. Later steps and retries start from the files, and Spark knows their
    size when it picks a join."""
    ship_package(df.sparkSession)
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (stored := _stored.get()) is not None:
        stored.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, as ``written`` stores it. The tables that ``build``
    stored on its way are removed, so it must hand on nothing else that reads
    them."""
    steps: list[str] = []
    outer = _stored.set(steps)
    try:
        built = build()
    finally:
        _stored.reset(outer)
    out = written(built, name)
    context = out.sparkSession.sparkContext
    for step in steps:
        path = context._jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return out


def take_lowest(df: DataFrame, keys: list[str], order: list[str], quota: DataFrame,
                buckets: int = 256) -> DataFrame:
    """``df`` with ``place``, the 0-based position of each row among the rows
    of its ``keys``, for the keys found in ``quota``, whose other columns are
    added too.

    Rows are numbered inside ``buckets`` slices of each key, dealt by a hash of
    ``order``, and each slice starts where the previous ones end. So no task
    holds more than a slice of a frequent key. Equal rows get different
    places. Null keys count as a key.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.lit("slice"), *order), F.lit(buckets)).cast("int"))
    sizes = written(sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n")), "slices")
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    starts = join_keys(starts, quota, keys)
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    numbered = sliced.withColumn("_row", F.row_number().over(within) - 1)
    return join_keys(numbered, starts, [*keys, "_slice"]).withColumn(
        "place", F.col("_start") + F.col("_row")).drop("_slice", "_start", "_row")


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which null equals null; the keys appear once."""
    renamed = right.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    on: Column = F.lit(True)
    for i, k in enumerate(keys):
        on = on & F.col(k).eqNullSafe(F.col(f"_r{i}"))
    return left.join(renamed, on, how).drop(*[f"_r{i}" for i in range(len(keys))])


def part_pairs(rows: DataFrame, keys: list[str], id_col: str, part_rows: int) -> DataFrame:
    """Deal each key's rows out so that all its pairs meet in some unit
    ``(*keys, first, second)`` of at most two parts of about ``part_rows``.

    Adds ``part``, a row's own part, besides ``first`` and ``second``. Pairs
    inside a part are those of the unit where ``first`` equals ``second``.
    Keys with one row are left out."""
    parts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(
        *keys, F.ceil(F.col("_n") / part_rows).cast("int").alias("_parts"))
    return rows.join(parts, keys).withColumn(
        "part", F.pmod(F.xxhash64(id_col), F.col("_parts")).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).withColumn(
        "first", F.least("part", "_other")).withColumn("second", F.greatest("part", "_other")).drop("_parts", "_other")
