"""Read the library's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lumicat import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        os.path.join(folder, f"{name}.parquet"))


class LibraryTables:
    """Lazy accessors for the six tables of one media library folder.

    ``scans`` and ``preferred_dirs`` are short lists of roots and directories;
    the other four grow with the library.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def scans(self) -> DataFrame:
        return self._read("scans")

    @property
    def preferred_dirs(self) -> DataFrame:
        return self._read("preferred_dirs")

    @property
    def media_objects(self) -> DataFrame:
        return self._read("media_objects")

    @property
    def catalog_files(self) -> DataFrame:
        return self._read("catalog_files")

    @property
    def catalog_paths(self) -> DataFrame:
        return self._read("catalog_paths")

    @property
    def store_entries(self) -> DataFrame:
        return self._read("store_entries")
