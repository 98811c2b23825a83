"""The stream queries over a table stored as one file and as several."""

import os

import pytest

from lumicat import library_queries as queries
from lumicat.schemas import INPUT_TABLES
from tests.conftest import data_folder, spark_rows


@pytest.mark.parametrize("name", ["stream_index_objects", "stream_duplicate_alerts", "stream_scan_progress",
                                  "stream_window_counts"])
def test_one_file_and_many_give_the_same(spark, tmp_path, name):
    source = data_folder("sf0.001")
    for table in INPUT_TABLES:
        if table != "media_objects":
            os.symlink(f"{source}/{table}.parquet", tmp_path / f"{table}.parquet")
    spark.read.parquet(f"{source}/media_objects.parquet").repartition(3).write.parquet(
        f"{tmp_path}/media_objects.parquet")
    one = spark_rows(getattr(queries, name)(spark, source))
    many = spark_rows(getattr(queries, name)(spark, str(tmp_path)))
    assert len(one) == len(many) > 0
    if name in ("stream_index_objects", "stream_scan_progress"):
        assert one == many
