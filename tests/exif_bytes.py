"""Build small image files carrying EXIF date tags, for tests.

The TIFF layout follows the public TIFF 6.0 / Exif 2.3 structure: header,
IFD0 with an optional pointer to the Exif sub-IFD, and ASCII values stored
after the directories.
"""

from __future__ import annotations

import struct

ASCII, SHORT, LONG = 2, 3, 4


def tiff_block(little: bool = True, ifd0: dict | None = None, exif: dict | None = None,
               raw_values: bool = False) -> bytes:
    """A TIFF block. ``ifd0`` and ``exif`` map tag -> str (ASCII) or
    (type, count, value_bytes)."""
    e = "<" if little else ">"
    ifd0 = dict(ifd0 or {})
    exif = dict(exif or {})
    header = (b"II" if little else b"MM") + struct.pack(e + "HI", 42, 8)

    def entries_size(d):
        return 2 + 12 * len(d) + 4

    n0 = len(ifd0) + (1 if exif else 0)
    ifd0_size = 2 + 12 * n0 + 4
    exif_at = 8 + ifd0_size
    data_at = exif_at + (entries_size(exif) if exif else 0)
    data = bytearray()

    def encode(d, extra=None):
        items = sorted(d.items())
        if extra:
            items = sorted(items + [extra])
        out = bytearray(struct.pack(e + "H", len(items)))
        for tag, v in items:
            if isinstance(v, str):
                raw = v.encode("latin-1") + b"\x00"
                kind, count = ASCII, len(raw)
            elif isinstance(v, tuple) and len(v) == 3:
                kind, count, raw = v
            else:
                kind, count, raw = LONG, 1, struct.pack(e + "I", v)
            if len(raw) <= 4 and kind != LONG:
                field = raw.ljust(4, b"\x00")
            elif kind == LONG and count == 1 and len(raw) == 4:
                field = raw
            else:
                field = struct.pack(e + "I", data_at + len(data))
                data.extend(raw)
            out += struct.pack(e + "HHI", tag, kind, count) + field
        out += struct.pack(e + "I", 0)
        return bytes(out)

    first = encode(ifd0, (34665, exif_at) if exif else None)
    second = encode(exif) if exif else b""
    return header + first + second + bytes(data)


def jpeg_with(block: bytes) -> bytes:
    app0 = b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    body = b"Exif\x00\x00" + block
    app1 = b"\xff\xe1" + struct.pack(">H", len(body) + 2) + body
    return b"\xff\xd8" + app0 + app1 + b"\xff\xda\x00\x02" + b"\x00" * 16 + b"\xff\xd9"


def png_with(block: bytes) -> bytes:
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + b"\x00\x00\x00\x00"
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", b"\x00" * 13) + chunk(b"eXIf", block)
            + chunk(b"IEND", b""))


def webp_with(block: bytes) -> bytes:
    def chunk(kind, body):
        pad = b"\x00" if len(body) % 2 else b""
        return kind + struct.pack("<I", len(body)) + body + pad
    body = b"WEBP" + chunk(b"VP8 ", b"\x00" * 10) + chunk(b"EXIF", block)
    return b"RIFF" + struct.pack("<I", len(body)) + body
