import datetime as dt

import pytest
from pyspark.sql import functions as F

from lumicat.functions.dates import iso_text, parse_exif_datetime
from lumicat.functions.exif import read_exif_dates
from lumicat.functions.media import is_media, suffix
from lumicat.functions.paths import ancestor_dirs, name_suffix, with_checksum_tag
from tests.exif_bytes import ASCII, SHORT, jpeg_with, png_with, tiff_block, webp_with

MEDIA_CASES = [
    ("/a/IMG_1.JPG", "jpg", True),
    ("/a/.hidden.jpg", "jpg", True),
    ("/a/.jpg", "", False),
    ("/a/x.jpg ", "jpg ", False),
    ("/a/x.heic", "heic", False),
    ("/a/Thumbs.db", "db", False),
    ("/a/_DSC0001.NEF", "nef", True),
    ("/a/clip.MOV", "mov", True),
    ("/a/b.jpg/file", "", False),
    ("/a/x.", "", False),
    ("/a/a..jpeg", "jpeg", True),
    ("/a/.DS_Store", "", False),
]


def test_media_suffix(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in MEDIA_CASES], "path string")
    got = {r.path: (r.ext, r.media) for r in df.select(
        "path", suffix(F.col("path")).alias("ext"), is_media(F.col("path")).alias("media")).collect()}
    assert got == {p: (e, m) for p, e, m in MEDIA_CASES}


DATE_CASES = [
    ("2023:06:15 10:30:00", dt.datetime(2023, 6, 15, 10, 30)),
    ("2023:6:5 1:2:3", dt.datetime(2023, 6, 5, 1, 2, 3)),
    ("2023:06: 5 10:30:00", dt.datetime(2023, 6, 5, 10, 30)),
    ("2023:06:15  10:30:00", dt.datetime(2023, 6, 15, 10, 30)),
    ("2024:02:29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("0001:01:01 00:00:00", dt.datetime(1, 1, 1)),
    ("0000:00:00 00:00:00", None),
    ("0000:01:01 00:00:00", None),
    ("2023:02:30 10:30:00", None),
    ("2023:06:15 10:30:00 ", None),
    (" 2023:06:15 10:30:00", None),
    ("2023-06-15 10:30:00", None),
    ("    :  :     :  :  ", None),
    ("", None),
    ("2023:06:15 24:00:00", None),
    ("2023:06:15 10:60:00", None),
    ("2023:06:15 10:30:60", None),
    ("2023:13:01 10:30:00", None),
    ("2023:06:15T10:30:00", None),
    ("2023:006:15 10:30:00", None),
    ("2023:06:15 10:30", None),
]


def test_parse_exif_datetime(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = {r.s: r.t for r in df.select("s", parse_exif_datetime(F.col("s")).alias("t")).collect()}
    assert got == dict(DATE_CASES)


def test_iso_text(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 6, 15, 10, 30),),
                                (dt.datetime(2023, 6, 15, 10, 30, 0, 120),),
                                (None,)], "t timestamp_ntz")
    got = [r.x for r in df.select(iso_text(F.col("t")).alias("x")).collect()]
    assert got == ["2023-06-15T10:30:00", "2023-06-15T10:30:00.000120", None]


def test_path_helpers(spark):
    df = spark.createDataFrame([("/vol/photos/album1/x.jpg", "abcdef0123456789" * 4)],
                               "path string, c string")
    r = df.select(ancestor_dirs(F.col("path")).alias("a"), name_suffix(F.col("path")).alias("s"),
                  with_checksum_tag(F.col("path"), F.col("c"), 12).alias("t")).first()
    assert r.a == ["", "/vol", "/vol/photos", "/vol/photos/album1"]
    assert r.s == ".jpg"
    assert r.t == "/vol/photos/album1/x-abcdef012345.jpg"
    df = spark.createDataFrame([("/v/.jpg",), ("/v/noext",), ("/v/a.b.c",)], "path string")
    got = [r.s for r in df.select(name_suffix(F.col("path")).alias("s")).collect()]
    assert got == ["", "", ".c"]


ORIGINAL, DATETIME = 36867, 306


@pytest.mark.parametrize("little", [True, False])
@pytest.mark.parametrize("wrap", [lambda b: b, jpeg_with, png_with, webp_with])
def test_exif_both_tags(little, wrap):
    block = tiff_block(little, ifd0={DATETIME: "2022:03:20 14:45:00"},
                       exif={ORIGINAL: "2021:07:15 10:30:00"})
    assert read_exif_dates(wrap(block)) == ("2021:07:15 10:30:00", "2022:03:20 14:45:00")


def test_exif_variants():
    only306 = tiff_block(True, ifd0={DATETIME: "2022:03:20 14:45:00"})
    assert read_exif_dates(jpeg_with(only306)) == (None, "2022:03:20 14:45:00")
    in_ifd0 = tiff_block(False, ifd0={ORIGINAL: "2021:01:01 00:00:00"})
    assert read_exif_dates(in_ifd0) == ("2021:01:01 00:00:00", None)
    both_places = tiff_block(True, ifd0={ORIGINAL: "1999:01:01 00:00:00"},
                             exif={ORIGINAL: "2001:01:01 00:00:00"})
    assert read_exif_dates(both_places)[0] == "2001:01:01 00:00:00"
    invalid_beside_valid = tiff_block(True, ifd0={DATETIME: "2022:03:20 14:45:00"},
                                      exif={ORIGINAL: "0000:00:00 00:00:00"})
    assert read_exif_dates(invalid_beside_valid) == ("0000:00:00 00:00:00", "2022:03:20 14:45:00")
    trailing = tiff_block(True, ifd0={DATETIME: "2022:03:20 14:45:00 "})
    assert read_exif_dates(trailing) == (None, "2022:03:20 14:45:00 ")


def test_exif_malformed():
    good = tiff_block(True, ifd0={DATETIME: "2022:03:20 14:45:00"},
                      exif={ORIGINAL: "2021:07:15 10:30:00"})
    assert read_exif_dates(good[:20]) == (None, None)
    assert read_exif_dates(jpeg_with(good[:30])) == (None, None)
    # A value whose offset points past the end of the block.
    cut = good[:-5]
    assert read_exif_dates(cut)[0] is None
    wrong_type = tiff_block(True, ifd0={DATETIME: (SHORT, 1, b"\x01\x00")})
    assert read_exif_dates(wrong_type) == (None, None)
    control = tiff_block(True, ifd0={DATETIME: (ASCII, 20, b"2022:03:20\x0714:45:00\x00")})
    assert read_exif_dates(control) == (None, None)
    for other in (b"", b"GIF89a" + b"\x00" * 20, b"\x00\x00\x00\x18ftypmp42", b"II*\x00"):
        assert read_exif_dates(other) == (None, None)


def test_exif_udf_matches_reader(spark):
    from lumicat.operators.objects import extract_exif_dates
    from lumicat.sources.tables import read_table
    from tests.conftest import data_folder
    objects = read_table(spark, data_folder("sf0.001"), "media_objects")
    got = sorted(((r.scan_id, r.root_rank, r.path, r.exif_original, r.exif_datetime)
                  for r in extract_exif_dates(objects).collect()), key=repr)
    rows = objects.filter(F.col("content").isNotNull()).collect()
    want = sorted(((r.scan_id, r.root_rank, r.path, *read_exif_dates(bytes(r.content)))
                   for r in rows), key=repr)
    assert len(want) > 100 and got == want
