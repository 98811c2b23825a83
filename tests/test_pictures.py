"""Pictures under changed metadata. The bytes are made-up JPEG segments."""

import hashlib

from lumicat.operators.pictures import picture_checksum, retagged_copies
from tests.conftest import assert_same

START, IMAGE = b"\xff\xd8", b"\xff\xda\x00\x04\x01\x02pixels\xff\xe1\x00\x04ab\xff\xd9"


def segment(marker: int, data: bytes) -> bytes:
    return bytes([0xFF, marker]) + (len(data) + 2).to_bytes(2, "big") + data


TABLE = segment(0xDB, b"table")


def test_only_metadata_before_the_image_is_left_out():
    plain = picture_checksum(START + TABLE + IMAGE)
    assert plain == hashlib.sha256(START + TABLE + IMAGE).hexdigest()
    tagged = START + segment(0xE1, b"Exif date") + TABLE + segment(0xED, b"caption") + segment(0xFE, b"") + IMAGE
    assert picture_checksum(tagged) == plain
    assert picture_checksum(START + segment(0xE0, b"JFIF") + TABLE + IMAGE) != plain
    assert picture_checksum(START + TABLE + IMAGE.replace(b"ab", b"ac")) != plain


def test_broken_segments_have_no_picture():
    for content in (b"", START, b"\x89PNG" + IMAGE, START + TABLE, START + b"\xff\xe1\x00\x01" + IMAGE,
                    START + b"\xff\xe1\xff\xff" + IMAGE, START + b"\x00" + IMAGE, START + TABLE[:-3]):
        assert picture_checksum(content) is None


def test_copies_are_grouped_by_picture(spark):
    contents = [START + TABLE + IMAGE, START + segment(0xFE, b"new caption") + TABLE + IMAGE, START + IMAGE, b"text", None]
    rows = spark.createDataFrame([(c,) for c in contents * 2], "content binary")
    sums = sorted(hashlib.sha256(c).hexdigest() for c in contents[:2])
    assert_same(retagged_copies(rows), [(picture_checksum(contents[0]), 2, tuple(sums))])
