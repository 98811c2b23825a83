"""Tables that a stream keeps up to date bucket by bucket.

Rows are dealt into a fixed number of buckets by a hash of their key. A micro-batch
rewrites the buckets it touches into a new folder and leaves the others where they
are; a small index, written last, names the folder of every bucket. A batch that is
run again after a stop starts from the index before it, so its first attempt has no
effect, and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from lumicat.jobs.snapshots import exists, list_folders
from lumicat.session import cut_lineage


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the columns that decide a row's bucket."""
    schema: StructType
    keys: tuple[str, ...]


class BucketedState:
    """Several bucketed tables below ``root`` that change together."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, TableSpec], buckets: int = 64):
        self.spark, self.root, self.tables, self.buckets = spark, root.rstrip("/"), tables, buckets

    def bucket(self, table: str) -> Column:
        return F.pmod(F.xxhash64(*self.tables[table].keys), F.lit(self.buckets)).cast("int")

    def touched(self, table: str, rows: DataFrame) -> list[int]:
        """The buckets that ``rows``, which have the table's keys, belong to."""
        return sorted(r.bucket for r in rows.select(self.bucket(table).alias("bucket")).distinct().collect())

    def _folders(self, before: int | None) -> dict[tuple[str, int], str]:
        """The folder of each bucket after the last batch, or the last ``before``."""
        done = [f for f in list_folders(self.spark, f"{self.root}/index") if exists(self.spark, f"{f}/_SUCCESS")]
        done = [f for f in done if before is None or int(f.rsplit("/batch=", 1)[1].split("-")[0]) < before]
        if not done:
            return {}
        rows = self.spark.read.schema("name string, bucket int, folder string").parquet(max(done)).collect()
        return {(r["name"], r["bucket"]): r["folder"] for r in rows}

    def read(self, table: str, only: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The table's rows, of the buckets ``only`` when given, as they were
        before batch ``before`` when given."""
        found = [folder for (name, bucket), folder in self._folders(before).items()
                 if name == table and (only is None or bucket in only)]
        schema = self.tables[table].schema
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def replace(self, batch_id: int, changes: dict[str, tuple[DataFrame, list[int]]]) -> None:
        """Put new contents in the given buckets of each table in ``changes``."""
        folders = self._folders(batch_id)
        stamp = f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        for table, (rows, touched) in changes.items():
            if not touched:
                continue
            path = f"{self.root}/{table}/{stamp}"
            rows.select(*self.tables[table].schema.names, self.bucket(table).alias("bucket")) \
                .repartition(min(len(touched), self.spark.sparkContext.defaultParallelism), "bucket").write.partitionBy("bucket").parquet(path)
            written = {int(f.rsplit("=", 1)[1]) for f in list_folders(self.spark, path)}
            for bucket in touched:
                folders.pop((table, bucket), None)
                if bucket in written:
                    folders[table, bucket] = f"{path}/bucket={bucket}"
        index = [(table, bucket, folder) for (table, bucket), folder in folders.items()]
        self.spark.createDataFrame(index, "name string, bucket int, folder string").coalesce(1) \
            .write.parquet(f"{self.root}/index/{stamp}")

    def change(self, batch_id: int, table: str, gone: DataFrame, added: DataFrame) -> tuple[DataFrame, list[int]]:
        """The new contents of the buckets that ``gone`` and ``added`` touch, for
        ``replace``. Both have all of the table's columns."""
        names = self.tables[table].schema.names
        touched = sorted({*self.touched(table, gone), *self.touched(table, added)})
        old = self.read(table, touched, batch_id)
        same = [old[c].eqNullSafe(gone[c]) for c in names]
        return cut_lineage(old.join(gone, same, "left_anti").unionByName(added.select(*names))), touched
