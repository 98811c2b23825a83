"""JPEG files that hold the same picture under different metadata.

Correcting a date or adding a caption changes a file's checksum but only a few
segments at its start. A picture's checksum leaves those segments out.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from lumicat.session import ship_package

JPEG_START = b"\xff\xd8"
#: Segments that hold EXIF and XMP (E1), captions (ED) and comments (FE).
METADATA_MARKERS = (0xE1, 0xED, 0xFE)
IMAGE_MARKER = 0xDA


def picture_checksum(content: bytes) -> str | None:
    """SHA-256 of a JPEG without its metadata segments; null when its segments
    do not lead to image data."""
    if content[:2] != JPEG_START:
        return None
    view, at, digest = memoryview(content), 2, hashlib.sha256(JPEG_START)
    while at + 4 <= len(view) and view[at] == 0xFF:
        marker, size = view[at + 1], int.from_bytes(view[at + 2:at + 4], "big")
        if marker == IMAGE_MARKER:
            digest.update(view[at:])
            return digest.hexdigest()
        end = at + 2 + size
        if size < 2 or end > len(view):
            return None
        if marker not in METADATA_MARKERS:
            digest.update(view[at:end])
        at = end
    return None


@F.pandas_udf(T.StringType())
def _picture(contents: pd.Series) -> pd.Series:
    return pd.Series([picture_checksum(c) for c in contents], dtype=object)


def retagged_copies(objects: DataFrame) -> DataFrame:
    """Pictures that two or more different contents share: ``picture``, how many
    ``contents``, and their ``checksums``. Bytes are hashed where they are read."""
    ship_package(objects.sparkSession)
    jpegs = objects.filter(F.substring("content", 1, 2) == F.lit(JPEG_START))
    hashed = jpegs.select(_picture("content").alias("picture"), F.sha2("content", 256).alias("checksum"))
    return hashed.filter("picture IS NOT NULL").distinct().groupBy("picture").agg(
        F.count(F.lit(1)).alias("contents"), F.sort_array(F.collect_list("checksum")).alias("checksums")).filter("contents >= 2")
