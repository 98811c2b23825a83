"""A small media library as listed rows: trips, a phone and an old disk that
hold eight files with five contents. The bytes are made-up text without EXIF, so
capture times are modification times."""

from __future__ import annotations

import datetime as dt

from lumicat import schemas

ROOT = "/t/lib"
TARGET = "/t/out"

_HERON, _RAIN = b"heron over the lake, at dawn", b"two seconds of rain on a tent"
_TREE = [
    ("trips/lake/heron.jpg", _HERON, "2021-09-04 06:12:00"),
    ("trips/lake/boat.png", b"red boat", "2021-09-05 17:40:00"),
    ("trips/fog.mov", b"fog", "2022-05-17 08:00:00"),
    ("phone/IMG_07.jpg", _HERON, "2021-09-04 06:12:00"),
    ("phone/clip.mp4", _RAIN, "2023-11-30 21:05:00"),
    ("phone/cat.gif", b"cat, blinking", "2023-11-02 12:00:00"),
    ("old disk/a/heron (1).jpg", _HERON, "2022-02-01 00:00:00"),
    ("old disk/rain.mp4", _RAIN, "2023-12-24 18:30:00"),
]


def tree_rows(extra: list | None = None, scan_id: int = 0):
    listed = dt.datetime(2025, 1, 1)
    rows = []
    for i, (rel, data, mtime) in enumerate(_TREE + (extra or [])):
        path = f"{ROOT}/{rel}"
        rows.append((scan_id, 0, path, path, len(data), dt.datetime.fromisoformat(mtime),
                     listed + dt.timedelta(seconds=i), bytearray(data)))
    return rows


def tree_objects(spark, extra: list | None = None):
    return spark.createDataFrame(tree_rows(extra), schemas.MEDIA_OBJECTS)


def empty_catalog(spark):
    return (spark.createDataFrame([], schemas.FILES), spark.createDataFrame([], schemas.FILE_PATHS))
