"""Declared schemas of the tables the library reads and writes.

Every source is read with one of these schemas instead of inferring one, so a
job fails early on a malformed input instead of silently changing types.
"""

from pyspark.sql import types as T

SCANS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("root_rank", T.IntegerType()),
    T.StructField("root", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

PREFERRED_DIRS = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("dir", T.StringType()),
])

MEDIA_OBJECTS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("root_rank", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("resolved_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("mtime", T.TimestampNTZType()),
    T.StructField("listed_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

FILES = T.StructType([
    T.StructField("checksum", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("canonical_path", T.StringType()),
])

FILE_PATHS = T.StructType([
    T.StructField("checksum", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("is_symlink", T.BooleanType()),
])

STORE_ENTRIES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("link_target", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("mtime", T.TimestampNTZType()),
])

STORE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("link_target", T.StringType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("mtime", T.TimestampNTZType()),
])

PLAN = T.StructType([
    T.StructField("checksum", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("reason", T.StringType()),
])

ERRORS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("root_rank", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("message", T.StringType()),
])

RETIRED = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("is_symlink", T.BooleanType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

IMPORTS = T.StructType([
    T.StructField("checksum", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("dst", T.StringType()),
])

# Table name -> declared schema, for the inputs a library folder holds.
INPUT_TABLES = {
    "scans": SCANS,
    "preferred_dirs": PREFERRED_DIRS,
    "media_objects": MEDIA_OBJECTS,
    "catalog_files": FILES,
    "catalog_paths": FILE_PATHS,
    "store_entries": STORE_ENTRIES,
}
