"""Catalog merges on built rows: last write wins, canonical paths stay
unique, recording is idempotent, and empty catalogs summarize to zeros."""

from lumicat import schemas
from lumicat.operators.catalog import (catalog_summary, copy_counts, record_paths,
                                       set_link_status, upsert_files)
from lumicat.operators.numbering import number_within
from tests.conftest import assert_same, ts

BATCH = ("scan_id long, root_rank int, path string, resolved_path string, "
         "checksum string, captured_at timestamp_ntz")


def test_upsert_last_write_and_clashes(spark):
    old = spark.createDataFrame([
        ("aaa", ts("2020-01-01 00:00:00"), "/old/a.jpg"),
        ("bbb", ts("2020-01-01 00:00:00"), "/x/edited.jpg"),
        ("ccc", None, "/old/c.jpg"),
    ], schemas.FILES)
    batch = spark.createDataFrame([
        (1, 0, "/p/a1.jpg", "/p/a1.jpg", "aaa", ts("2021-01-01 00:00:00")),
        (2, 0, "/p/a0.jpg", "/p/a0.jpg", "aaa", ts("2022-01-01 00:00:00")),
        (1, 1, "/q/a9.jpg", "/q/a9.jpg", "aaa", ts("2023-01-01 00:00:00")),
        # The edited file now holds new bytes: its path goes to the new checksum.
        (2, 1, "/x/edited.jpg", "/x/edited.jpg", "ddd", None),
    ], BATCH)
    got = upsert_files(old, batch)
    assert_same(got, [("aaa", ts("2022-01-01 00:00:00"), "/p/a0.jpg"),
                      ("ccc", None, "/old/c.jpg"),
                      ("ddd", None, "/x/edited.jpg")])


def test_record_paths_idempotent(spark):
    old = spark.createDataFrame([("aaa", "/p/a.jpg", True)], schemas.FILE_PATHS)
    batch = spark.createDataFrame([
        (1, 0, "/p/a.jpg", "/p/a.jpg", "aaa", None),
        (2, 0, "/p/a.jpg", "/p/a.jpg", "bbb", None),
        (2, 0, "/p/l.jpg", "/p/a.jpg", "bbb", None),
    ], BATCH)
    once = record_paths(old, batch)
    expected = [("aaa", "/p/a.jpg", True), ("bbb", "/p/a.jpg", False)]
    assert_same(once, expected)
    assert_same(record_paths(once, batch), expected)


def test_set_link_status(spark):
    paths = spark.createDataFrame([("a", "/x", False), ("b", "/x", False), ("a", "/y", True),
                                   ("a", "/z", True)], schemas.FILE_PATHS)
    updates = spark.createDataFrame([("/x", True), ("/y", False), ("/new", True)],
                                    "path string, is_symlink boolean")
    assert_same(set_link_status(paths, updates),
                [("a", "/x", True), ("b", "/x", True), ("a", "/y", False), ("a", "/z", True)])


def test_empty_catalog(spark):
    files = spark.createDataFrame([], schemas.FILES)
    paths = spark.createDataFrame([], schemas.FILE_PATHS)
    assert_same(catalog_summary(files, paths), [(0, 0, 0)])
    one = spark.createDataFrame([("aaa", None, "/p/a.jpg")], schemas.FILES)
    assert_same(copy_counts(one, paths), [("aaa", 0, 0, 0, False)])


def test_number_within_splits_hot_group(spark):
    rows = [("hot", f"/p/{i:05d}") for i in range(3000)] + \
           [(f"k{i}", f"/q/{j}") for i in range(50) for j in range(3)]
    df = spark.createDataFrame(rows, "checksum string, dst string")
    got = number_within(df, ["checksum"], ["dst"], start=1)
    expected = []
    for key in sorted({r[0] for r in rows}):
        for n, (_, dst) in enumerate(sorted(r for r in rows if r[0] == key), start=1):
            expected.append((key, dst, n))
    assert_same(got.select("checksum", "dst", "seq"), expected)
