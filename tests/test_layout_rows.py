"""Destinations on built rows: clashes are renamed, never dropped."""

import datetime as dt

from lumicat import schemas
from lumicat.operators.layout import dated_path, preferred_match, resolve_destinations
from tests.conftest import assert_same, ts

A, B, C = "a" * 64, "b" * 64, "c" * 64
A2 = "a" * 12 + "1" * 52
AS_OF = dt.date(2026, 1, 10)


def _store(spark, rows):
    return spark.createDataFrame(
        [(p, "file", None, c, 1, ts("2024-01-01 00:00:00")) for p, c in rows], schemas.STORE)


def test_dated_path_and_null_time(spark):
    files = spark.createDataFrame([
        (A, ts("2023-06-15 10:30:00"), "/vol/photos/x/IMG_1.JPG"),
        (B, None, "/vol/p/na me .jpg")], schemas.FILES)
    assert_same(dated_path(files, "/vol/library/", AS_OF),
                [(A, "/vol/library/2023/06/IMG_1.JPG"), (B, "/vol/library/2026/01/na me .jpg")])


def test_clash_renaming(spark):
    files = spark.createDataFrame([
        (A, ts("2023-06-01 00:00:00"), "/s/1/IMG.jpg"),
        (A2, ts("2023-06-02 00:00:00"), "/s/3/IMG.jpg"),
        (B, ts("2023-06-20 00:00:00"), "/s/2/IMG.jpg"),
        (C, ts("2023-06-25 00:00:00"), "/out/2023/06/IMG.jpg"),
    ], schemas.FILES)
    store = _store(spark, [])
    prefs = spark.createDataFrame([(1, "/nowhere")], "rank int, dir string")
    got = resolve_destinations(files, store, prefs, "/out", AS_OF)
    assert_same(got.select("checksum", "canonical_path"), [
        (C, "/out/2023/06/IMG.jpg"),
        (A, "/out/2023/06/IMG-" + A[:16] + ".jpg"),
        (A2, "/out/2023/06/IMG-" + A2[:16] + ".jpg"),
        (B, "/out/2023/06/IMG-" + B[:12] + ".jpg"),
    ])


def test_preferred_directories_match_whole_components(spark):
    files = spark.createDataFrame([(A, None, "/x/a.jpg"), (B, None, "/x/b.jpg")], schemas.FILES)
    store = _store(spark, [("/vol/photos/album10/a.jpg", A), ("/vol/photos/album1/z/b.jpg", B),
                           ("/vol/photos/album1/a.xmp", B), ("/vol/archive/b.jpg", B)])
    prefs = spark.createDataFrame([(1, "/vol/archive/"), (2, "/vol/photos/album1")],
                                  "rank int, dir string")
    assert_same(preferred_match(files, store, prefs), [(B, 1, "/vol/archive/b.jpg")])
