"""Operators over listed objects: keep media, one row per resolved path,
hash, read EXIF dates, date, and quarantine unreadable rows.

``content`` is the only wide column. Every operator here computes what it
needs from the bytes in the scan stage and drops them before any shuffle,
except ``distinct_objects`` which must return them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lumicat.functions.dates import parse_exif_datetime
from lumicat.functions.exif import exif_dates
from lumicat.functions.media import is_media

OBJECT_COLUMNS = ["scan_id", "root_rank", "path", "resolved_path",
                  "size_bytes", "mtime", "listed_at", "content"]
INDEX_COLUMNS = ["scan_id", "resolved_path", "root_rank", "path", "size_bytes", "mtime",
                 "listed_at", "checksum", "content_bytes", "captured_at"]


def pick_order(unreadable) -> "F.Column":
    """Order of the rows competing for one ``(scan_id, resolved_path)``: a
    readable row comes before unreadable ones, then the smallest ``(root_rank,
    path)`` wins. Repeated listings of that row are told apart by preferring a
    known mtime, then the earliest listing, mtime and smallest size, so the
    pick never depends on partitioning."""
    return F.struct(unreadable.alias("unread"), "root_rank", "path",
                    F.col("mtime").isNull().alias("no_mtime"), "listed_at", "mtime", "size_bytes")


def filter_media(objects: DataFrame) -> DataFrame:
    """Rows whose path ends in a supported media extension, repeats kept."""
    return objects.filter(is_media(F.col("path")))


def distinct_objects(media: DataFrame) -> DataFrame:
    """One row per ``(scan_id, resolved_path)``: the readable one with the
    smallest ``(root_rank, path)``, so overlapping roots and links count once
    and a file that any listing could read is never lost.

    A grouped ``min_by`` (not a window) lets each map task drop its own
    repeats before the shuffle.
    """
    cols = [c for c in OBJECT_COLUMNS if c not in ("scan_id", "resolved_path")]
    picked = media.groupBy("scan_id", "resolved_path").agg(
        F.min_by(F.struct(*cols), pick_order(F.col("content").isNull())).alias("row"))
    return picked.select(*[F.col(c) if c in ("scan_id", "resolved_path") else F.col("row." + c)
                           for c in OBJECT_COLUMNS])


def checksum_objects(objects: DataFrame) -> DataFrame:
    """Lower-case SHA-256 hex of each readable object's whole content."""
    return objects.filter(F.col("content").isNotNull()).select(
        "scan_id", "root_rank", "path", "resolved_path",
        F.sha2(F.col("content"), 256).alias("checksum"))


def extract_exif_dates(objects: DataFrame) -> DataFrame:
    """The EXIF DateTimeOriginal and DateTime strings of each readable object."""
    return objects.filter(F.col("content").isNotNull()).select(
        "scan_id", "root_rank", "path",
        exif_dates(F.col("content")).alias("exif")).select(
        "scan_id", "root_rank", "path", "exif.exif_original", "exif.exif_datetime")


def exif_capture_time(exif_original, exif_datetime):
    """``(tag, value, parsed)`` of the chosen EXIF tag: DateTimeOriginal when
    present, else DateTime. A present but invalid value is not replaced by
    the other tag."""
    chosen = F.coalesce(exif_original, exif_datetime)
    return chosen, parse_exif_datetime(chosen)


def annotate_objects(objects: DataFrame, with_dates: bool = True,
                     readable_only: bool = True) -> DataFrame:
    """Readable rows with their metadata, ``checksum``, ``content_bytes`` and,
    when asked, the EXIF strings, ``exif_time`` and ``captured_at``; the
    bytes themselves are dropped.

    This is the one place content is read for indexing, so hashing and EXIF
    parsing run once per row in the scan stage. Rows of ``scan_objects``
    carry checksums instead of bytes and are taken as they are.
    """
    hashed = "checksum" in objects.columns
    readable = (objects.filter(F.col("checksum" if hashed else "content").isNotNull())
                if readable_only else objects)
    base = [c for c in OBJECT_COLUMNS if c != "content"]
    cols = base + (["checksum", "content_bytes"] if hashed else [
        F.sha2(F.col("content"), 256).alias("checksum"),
        F.octet_length(F.col("content")).cast("long").alias("content_bytes")])
    if not with_dates:
        return readable.select(*cols)
    if {"exif_original", "exif_datetime"} <= set(objects.columns):
        # The listing already carries the EXIF strings; no bytes are parsed.
        out = readable.select(*cols, F.struct("exif_original", "exif_datetime").alias("exif"))
    else:
        out = readable.select(*cols, exif_dates(F.col("content")).alias("exif"))
    chosen, parsed = exif_capture_time(F.col("exif.exif_original"), F.col("exif.exif_datetime"))
    return out.select(
        *base, "checksum", "content_bytes",
        F.col("exif.exif_original").alias("exif_original"),
        F.col("exif.exif_datetime").alias("exif_datetime"),
        parsed.alias("exif_time"),
        F.coalesce(parsed, F.col("mtime")).alias("captured_at"))


def capture_time(objects: DataFrame) -> DataFrame:
    """Capture time of each readable media row: its EXIF time, else its
    modification time as stored, else null."""
    dated = annotate_objects(filter_media(objects))
    return dated.select("scan_id", "root_rank", "path", "captured_at")


def quarantine_errors(objects: DataFrame) -> DataFrame:
    """One error row per ``(scan_id, root_rank, path)`` of a media row whose
    bytes could not be read. Such rows never reach indexing."""
    return unreadable_rows(filter_media(objects), "content")


def unreadable_rows(rows: DataFrame, column: str) -> DataFrame:
    """One error row per ``(scan_id, root_rank, path)`` where ``column`` is null."""
    return (rows.filter(F.col(column).isNull())
            .select("scan_id", "root_rank", "path")
            .distinct()
            .select("scan_id", "root_rank", "path",
                    F.lit("read").alias("stage"),
                    F.lit("content could not be read").alias("message")))


def index_rows(objects: DataFrame) -> DataFrame:
    """Media rows with checksum and capture time (null checksum when
    unreadable): all that indexing needs from the bytes, computed once."""
    return annotate_objects(filter_media(objects), readable_only=False).select(*INDEX_COLUMNS)


def pick_readable(rows: DataFrame) -> DataFrame:
    """Of annotated media rows, the one ``distinct_objects`` picks for each
    ``(scan_id, resolved_path)`` that could be read."""
    keep = [c for c in rows.columns if c not in ("scan_id", "resolved_path")]
    picked = rows.filter(F.col("checksum").isNotNull()).groupBy("scan_id", "resolved_path").agg(
        F.min_by(F.struct(*keep), pick_order(F.lit(False))).alias("row"))
    return picked.select("scan_id", "resolved_path", "row.*")


def index_batch(objects: DataFrame) -> DataFrame:
    """The rows indexing merges into the catalog, each with checksum and
    capture time. Hashing and dating happen before rows are picked, so no
    bytes are ever shuffled."""
    return pick_readable(index_rows(objects))


# DuckDB statements of the same results, for tests.
def _media_sql() -> str:
    from lumicat.functions.media import MEDIA_FILTER_SQL
    return MEDIA_FILTER_SQL


FILTER_MEDIA_SQL = f"SELECT * FROM media_objects WHERE {_media_sql()}"

CHECKSUM_OBJECTS_SQL = """
SELECT scan_id, root_rank, path, resolved_path, sha256(content) AS checksum
FROM media_objects WHERE content IS NOT NULL"""

DISTINCT_OBJECTS_SQL = f"""
SELECT scan_id, root_rank, path, resolved_path, size_bytes, mtime, listed_at, content FROM (
  SELECT *, row_number() OVER (PARTITION BY scan_id, resolved_path
                               ORDER BY content IS NULL, root_rank, path, mtime IS NULL,
                                        listed_at, mtime, size_bytes) AS rn
  FROM media_objects WHERE {_media_sql()}) WHERE rn = 1"""

QUARANTINE_ERRORS_SQL = f"""
SELECT DISTINCT scan_id, root_rank, path, 'read' AS stage, 'content could not be read' AS message
FROM media_objects WHERE content IS NULL AND {_media_sql()}"""
