"""Reports written and read back: CSV quoting, JSON nulls, text blocks."""

import csv
import glob
import json

import pytest

from lumicat import schemas
from tests.conftest import ts

A, B, C = "a" * 64, "b" * 64, "c" * 64


@pytest.fixture(scope="module")
def catalog(spark):
    files = spark.createDataFrame([
        (A, ts("2023-06-15 10:30:00"), '/p/with, comma "and quotes".jpg'),
        (B, None, "/p/b.jpg"),
        (C, ts("2024-01-02 03:04:05.000120"), "/p/c.jpg"),
    ], schemas.FILES)
    paths = spark.createDataFrame([
        (A, '/p/with, comma "and quotes".jpg', False),
        (A, "/p/line\nbreak.jpg", True),
        (A, "/p/trailing .jpg ", False),
        (B, "/p/b.jpg", False),
    ], schemas.FILE_PATHS)
    return files, paths


def test_size_rounds_half_to_even(spark):
    from lumicat.operators.store import follow_links, storage_statistics
    files = spark.createDataFrame([(A, None, "/p/a.jpg")], schemas.FILES)
    paths = spark.createDataFrame([(A, "/p/a.jpg", False)], schemas.FILE_PATHS)
    store = spark.createDataFrame([("/p/a.jpg", "file", None, A, 131072, ts("2024-01-01 00:00:00"))],
                                  schemas.STORE)
    row = storage_statistics(files, paths, store, follow_links(store)).first()
    assert (row.total_size_bytes, row.total_size_mb) == (131072, 0.12)
