"""Read the two EXIF capture-date tags from an object's bytes.

The EXIF block is a TIFF structure (TIFF 6.0, Exif 2.3): a byte-order mark
('II' little-endian or 'MM' big-endian), the number 42, and the offset of the
first image file directory (IFD0). Each IFD holds 12-byte entries of tag,
type, count and an inline value or an offset into the block. The block is
the whole file for TIFF-based images and camera raw files, or is embedded in
a JPEG APP1 segment, a PNG ``eXIf`` chunk or a WebP ``EXIF`` chunk.

The reader is bounds-checked and never raises: a malformed or truncated
block gives no values, and a value reaching outside the block, or holding
a byte outside printable ASCII, is dropped.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

TAG_DATETIME = 306             # DateTime, in IFD0
TAG_DATETIME_ORIGINAL = 36867  # DateTimeOriginal, in the Exif sub-IFD
TAG_EXIF_IFD = 34665           # pointer from IFD0 to the Exif sub-IFD
TYPE_ASCII = 2
TYPE_LONG = 4
TYPE_IFD = 13

EXIF_HEADER = b"Exif\x00\x00"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class _Malformed(Exception):
    pass


def _jpeg_block(data: bytes) -> bytes | None:
    pos = 2
    n = len(data)
    while pos + 4 <= n:
        if data[pos] != 0xFF:
            return None
        marker = data[pos + 1]
        if marker == 0xFF:           # fill byte
            pos += 1
            continue
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            pos += 2
            continue
        if marker in (0xDA, 0xD9):   # image data or end: no metadata follows
            return None
        length = struct.unpack(">H", data[pos + 2:pos + 4])[0]
        if length < 2:
            return None
        if marker == 0xE1 and data[pos + 4:pos + 2 + length].startswith(EXIF_HEADER):
            return data[pos + 4 + len(EXIF_HEADER):pos + 2 + length]
        pos += 2 + length
    return None


def _png_block(data: bytes) -> bytes | None:
    pos = len(PNG_SIGNATURE)
    n = len(data)
    while pos + 8 <= n:
        length = struct.unpack(">I", data[pos:pos + 4])[0]
        kind = data[pos + 4:pos + 8]
        if kind == b"eXIf":
            body = data[pos + 8:pos + 8 + length]
            return body[len(EXIF_HEADER):] if body.startswith(EXIF_HEADER) else body
        if kind == b"IEND":
            return None
        pos += 12 + length
    return None


def _webp_block(data: bytes) -> bytes | None:
    pos = 12
    n = len(data)
    while pos + 8 <= n:
        kind = data[pos:pos + 4]
        length = struct.unpack("<I", data[pos + 4:pos + 8])[0]
        if kind == b"EXIF":
            body = data[pos + 8:pos + 8 + length]
            return body[len(EXIF_HEADER):] if body.startswith(EXIF_HEADER) else body
        pos += 8 + length + (length & 1)
    return None


def exif_block(data: bytes | None) -> bytes | None:
    """The TIFF-structured EXIF block inside ``data``, if the format has one."""
    if not data:
        return None
    if data[:4] in (b"II*\x00", b"MM\x00*"):
        return data
    if data[:2] == b"\xff\xd8":
        return _jpeg_block(data)
    if data[:8] == PNG_SIGNATURE:
        return _png_block(data)
    if data[:4] == b"RIFF" and data[8:12] == b"WEBP":
        return _webp_block(data)
    return None


def _read_ifd(block: bytes, offset: int, endian: str) -> dict[int, tuple[int, int, bytes]]:
    """Entries of the IFD at ``offset``: tag -> (type, count, 4-byte field)."""
    if offset < 8 or offset + 2 > len(block):
        raise _Malformed
    count = struct.unpack(endian + "H", block[offset:offset + 2])[0]
    end = offset + 2 + 12 * count
    if end > len(block):
        raise _Malformed
    entries: dict[int, tuple[int, int, bytes]] = {}
    for i in range(count):
        at = offset + 2 + 12 * i
        tag, kind, n = struct.unpack(endian + "HHI", block[at:at + 8])
        entries.setdefault(tag, (kind, n, block[at + 8:at + 12]))
    return entries


def _ascii_value(block: bytes, entry, endian: str) -> str | None:
    if entry is None:
        return None
    kind, count, field = entry
    if kind != TYPE_ASCII:
        return None
    if count <= 4:
        raw = field[:count]
    else:
        start = struct.unpack(endian + "I", field)[0]
        if start + count > len(block):
            return None
        raw = block[start:start + count]
    raw = raw.split(b"\x00", 1)[0]
    if any(b < 0x20 or b > 0x7E for b in raw):
        return None
    return raw.decode("ascii")


def read_exif_dates(data: bytes | None) -> tuple[str | None, str | None]:
    """``(DateTimeOriginal, DateTime)`` strings of one object, unparsed.

    DateTimeOriginal is taken from the Exif sub-IFD, else from IFD0;
    DateTime from IFD0.
    """
    block = exif_block(data)
    if block is None or len(block) < 8:
        return None, None
    order = block[:2]
    if order == b"II":
        endian = "<"
    elif order == b"MM":
        endian = ">"
    else:
        return None, None
    try:
        if struct.unpack(endian + "H", block[2:4])[0] != 42:
            return None, None
        ifd0 = _read_ifd(block, struct.unpack(endian + "I", block[4:8])[0], endian)
        original = None
        pointer = ifd0.get(TAG_EXIF_IFD)
        if pointer is not None and pointer[0] in (TYPE_LONG, TYPE_IFD) and pointer[1] >= 1:
            sub = _read_ifd(block, struct.unpack(endian + "I", pointer[2])[0], endian)
            original = _ascii_value(block, sub.get(TAG_DATETIME_ORIGINAL), endian)
        if original is None:
            original = _ascii_value(block, ifd0.get(TAG_DATETIME_ORIGINAL), endian)
        return original, _ascii_value(block, ifd0.get(TAG_DATETIME), endian)
    except (_Malformed, struct.error):
        return None, None


EXIF_DATES_TYPE = T.StructType([
    T.StructField("exif_original", T.StringType()),
    T.StructField("exif_datetime", T.StringType()),
])


@F.pandas_udf(EXIF_DATES_TYPE)
def _exif_dates(content: pd.Series) -> pd.DataFrame:
    pairs = [read_exif_dates(v) for v in content]
    return pd.DataFrame(pairs, columns=["exif_original", "exif_datetime"], dtype=object)


def may_hold_exif(content: Column) -> Column:
    """Cheap JVM-side test of the magic bytes of formats that can carry EXIF,
    so videos and other formats never cross into Python."""
    head4 = F.substring(content, 1, 4)
    return (
        (F.substring(content, 1, 2) == F.lit(b"\xff\xd8"))
        | head4.isin(F.lit(b"II*\x00"), F.lit(b"MM\x00*"), F.lit(b"\x89PNG"))
        | ((head4 == F.lit(b"RIFF")) & (F.substring(content, 9, 4) == F.lit(b"WEBP")))
    )


def exif_dates(content: Column) -> Column:
    """Struct of the EXIF ``exif_original`` and ``exif_datetime`` strings."""
    from lumicat.session import ship_package
    ship_package()
    return _exif_dates(F.when(may_hold_exif(content), content))
