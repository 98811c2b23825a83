"""The catalog: a ``files`` table (one row per content) and a ``file_paths``
table (one row per recorded location of a content).

Merges keep the keys the catalog promises: ``checksum`` in files, and
``(checksum, path)`` in file_paths. Aggregates over a content's paths use
counts and ``min_by`` so one content with very many paths never has to fit
in one task; only ``catalog_view`` builds per-content arrays, because its
output is that array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lumicat.functions.media import MEDIA_FILTER_SQL


def upsert_files(files: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge indexed rows into ``files`` by checksum.

    Every row is a write, in ``(scan_id, root_rank, path)`` order, old rows
    first. A write sets its checksum's timestamp and canonical path (the path
    as listed) and takes that path from any other checksum. So a content stays
    exactly when its own last write is also the last write to its path, and
    merging scans in several runs gives the same table as one run.
    """
    def write(order: list, timestamp: str, path: str):
        return F.struct(*order, F.col(path).alias("canonical_path"), "checksum",
                        F.col(timestamp).alias("timestamp")).alias("written")

    none = [F.lit(None).cast("long").alias("scan_id"), F.lit(None).cast("int").alias("root_rank")]
    writes = batch.select(write([F.lit(1).alias("run"), "scan_id", "root_rank"], "captured_at", "path")) \
        .unionByName(files.select(write([F.lit(0).alias("run"), *none], "timestamp", "canonical_path")))
    of_content = writes.groupBy("written.checksum").agg(F.max("written").alias("last"))
    of_path = writes.groupBy("written.canonical_path").agg(F.max("written").alias("path_last"))
    return (of_content.select("last.*")
            .join(of_path.select("path_last.checksum", "canonical_path"),
                  ["checksum", "canonical_path"], "left_semi")
            .select("checksum", "timestamp", "canonical_path"))


def record_paths(file_paths: DataFrame, batch: DataFrame) -> DataFrame:
    """Add each indexed ``(checksum, resolved_path)`` pair not yet recorded,
    unflagged; existing rows keep their flag and nothing is removed."""
    new = (batch.select("checksum", F.col("resolved_path").alias("path"))
           .distinct()
           .join(file_paths.select("checksum", "path"), ["checksum", "path"], "left_anti")
           .withColumn("is_symlink", F.lit(False)))
    return file_paths.select("checksum", "path", "is_symlink").unionByName(new)


def link_updates_from_store(store_entries: DataFrame) -> DataFrame:
    """One ``(path, is_symlink)`` per stored path: true when it is a link."""
    return store_entries.groupBy("path").agg(
        F.max(F.col("kind") == "link").alias("is_symlink"))


def set_link_status(file_paths: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the link flag of every row whose path has an update, under every
    checksum recording it. Unknown paths change nothing."""
    upd = updates.select("path", F.col("is_symlink").alias("new_flag"))
    return (file_paths.join(upd, "path", "left")
            .select("checksum", "path",
                    F.coalesce("new_flag", "is_symlink").alias("is_symlink")))


def lookup_files(files: DataFrame, checksums: DataFrame) -> DataFrame:
    """The files rows of the asked checksums; unknown checksums give nothing."""
    return files.join(checksums.select("checksum").distinct(), "checksum", "left_semi")


def lookup_paths(file_paths: DataFrame, checksums: DataFrame) -> DataFrame:
    """Every recorded location, links included, of the asked checksums."""
    return file_paths.join(checksums.select("checksum").distinct(), "checksum", "left_semi")


def physical_copies(file_paths: DataFrame) -> DataFrame:
    """Recorded locations not flagged as links; the flag is trusted."""
    return file_paths.filter(~F.col("is_symlink")).select("checksum", "path")


def catalog_view(files: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Each file with the sorted array of its ``(path, is_symlink)`` locations,
    empty when it has none, in checksum order."""
    nested = file_paths.groupBy("checksum").agg(
        F.sort_array(F.collect_list(F.struct("path", "is_symlink"))).alias("paths"))
    empty = F.array().cast("array<struct<path:string,is_symlink:boolean>>")
    return (files.join(nested, "checksum", "left")
            .select("checksum", "timestamp", "canonical_path",
                    F.coalesce("paths", empty).alias("paths"))
            .orderBy("checksum"))


def duplicate_groups(file_paths: DataFrame) -> DataFrame:
    """Checksums with more than one location not flagged as a link."""
    return (physical_copies(file_paths).groupBy("checksum")
            .agg(F.count(F.lit(1)).alias("physical_count"))
            .filter(F.col("physical_count") > 1))


def copy_counts(files: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Per file: all recorded paths, physical ones and links; a file is a
    duplicate when it has more than one path, links included."""
    counts = file_paths.groupBy("checksum").agg(
        F.count(F.lit(1)).alias("copy_count"),
        F.count_if(F.col("is_symlink")).alias("symlink_count"))
    joined = files.select("checksum").join(counts, "checksum", "left")
    copies = F.coalesce("copy_count", F.lit(0)).cast("long")
    links = F.coalesce("symlink_count", F.lit(0)).cast("long")
    return joined.select("checksum", copies.alias("copy_count"),
                         (copies - links).alias("physical_count"),
                         links.alias("symlink_count"),
                         (copies > 1).alias("is_duplicate"))


def catalog_summary(files: DataFrame, file_paths: DataFrame) -> DataFrame:
    """One row: files, files with duplicates and links; zeros when empty."""
    return copy_counts(files, file_paths).agg(
        F.count(F.lit(1)).alias("total_files"),
        F.coalesce(F.count_if("is_duplicate"), F.lit(0)).cast("long").alias("files_with_duplicates"),
        F.coalesce(F.sum("symlink_count"), F.lit(0)).cast("long").alias("total_symlinks"))


def is_deduplicated(file_paths: DataFrame) -> DataFrame:
    """One row: true when no checksum has two unflagged locations."""
    return duplicate_groups(file_paths).agg(
        (F.count(F.lit(1)) == 0).alias("deduplicated"))


def catalog_integrity(files: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Rows that break the catalog's own rules, one per problem."""
    fp = file_paths.select("checksum", "path")
    orphan = (fp.join(files.select("checksum"), "checksum", "left_anti")
              .select(F.lit("path_without_file").alias("problem"), "checksum", "path"))
    pathless = (files.join(fp.select("checksum"), "checksum", "left_anti")
                .select(F.lit("file_without_paths").alias("problem"), "checksum",
                        F.col("canonical_path").alias("path")))
    unrecorded = (files.join(fp.select("checksum"), "checksum", "left_semi")
                  .join(fp.withColumnRenamed("path", "canonical_path"),
                        ["checksum", "canonical_path"], "left_anti")
                  .select(F.lit("canonical_not_recorded").alias("problem"), "checksum",
                          F.col("canonical_path").alias("path")))
    shared = (fp.groupBy("path").agg(F.count_distinct("checksum").alias("n"))
              .filter(F.col("n") > 1).select("path"))
    two = (fp.join(shared, "path", "left_semi").distinct()
           .select(F.lit("path_in_two_files").alias("problem"), "checksum", "path"))
    return orphan.unionByName(pathless).unionByName(unrecorded).unionByName(two)


# DuckDB statements of the same results, over tables registered under their
# own names; tests compare the operators with them.
_MEDIA_BATCH_SQL = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scan_id, resolved_path
                           ORDER BY content IS NULL, root_rank, path, mtime IS NULL,
                                    listed_at, mtime, size_bytes) AS rn
  FROM media_objects WHERE {MEDIA_FILTER_SQL}),
batch AS (
  SELECT DISTINCT sha256(content) AS checksum, resolved_path
  FROM ranked WHERE rn = 1 AND content IS NOT NULL)"""

RECORD_PATHS_SQL = f"""
WITH {_MEDIA_BATCH_SQL}
SELECT checksum, path, is_symlink FROM catalog_paths
UNION ALL
SELECT b.checksum, b.resolved_path AS path, false AS is_symlink FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM catalog_paths c WHERE c.checksum = b.checksum AND c.path = b.resolved_path)
"""

SET_LINK_STATUS_SQL = """
WITH upd AS (SELECT path, bool_or(kind = 'link') AS flag FROM store_entries GROUP BY path)
SELECT c.checksum, c.path, coalesce(u.flag, c.is_symlink) AS is_symlink
FROM catalog_paths c LEFT JOIN upd u ON u.path = c.path
"""

LOOKUP_FILES_SQL = """
SELECT f.* FROM catalog_files f
WHERE f.checksum IN (SELECT sha256(content) FROM media_objects WHERE content IS NOT NULL)
"""

LOOKUP_PATHS_SQL = """
SELECT p.* FROM catalog_paths p
WHERE p.checksum IN (SELECT sha256(content) FROM media_objects WHERE content IS NOT NULL)
"""

PHYSICAL_COPIES_SQL = "SELECT checksum, path FROM catalog_paths WHERE NOT is_symlink"

CATALOG_VIEW_SQL = """
SELECT f.checksum, f.timestamp, f.canonical_path,
       coalesce((SELECT list({'path': p.path, 'is_symlink': p.is_symlink} ORDER BY p.path)
                 FROM catalog_paths p WHERE p.checksum = f.checksum), []) AS paths
FROM catalog_files f ORDER BY f.checksum
"""

DUPLICATE_GROUPS_SQL = """
SELECT checksum, count(*)::BIGINT AS physical_count FROM catalog_paths
WHERE NOT is_symlink GROUP BY checksum HAVING count(*) > 1
"""

COPY_COUNTS_SQL = """
SELECT f.checksum,
       count(p.path)::BIGINT AS copy_count,
       (count(p.path) - count(p.path) FILTER (WHERE p.is_symlink))::BIGINT AS physical_count,
       (count(p.path) FILTER (WHERE p.is_symlink))::BIGINT AS symlink_count,
       count(p.path) > 1 AS is_duplicate
FROM catalog_files f LEFT JOIN catalog_paths p ON p.checksum = f.checksum
GROUP BY f.checksum
"""

CATALOG_SUMMARY_SQL = f"""
WITH cc AS ({COPY_COUNTS_SQL})
SELECT count(*)::BIGINT AS total_files,
       (count(*) FILTER (WHERE is_duplicate))::BIGINT AS files_with_duplicates,
       coalesce(sum(symlink_count), 0)::BIGINT AS total_symlinks
FROM cc
"""

IS_DEDUPLICATED_SQL = f"SELECT count(*) = 0 AS deduplicated FROM ({DUPLICATE_GROUPS_SQL})"

CATALOG_INTEGRITY_SQL = """
SELECT 'path_without_file' AS problem, p.checksum, p.path FROM catalog_paths p
WHERE p.checksum NOT IN (SELECT checksum FROM catalog_files)
UNION ALL
SELECT 'file_without_paths', f.checksum, f.canonical_path FROM catalog_files f
WHERE f.checksum NOT IN (SELECT checksum FROM catalog_paths)
UNION ALL
SELECT 'canonical_not_recorded', f.checksum, f.canonical_path FROM catalog_files f
WHERE f.checksum IN (SELECT checksum FROM catalog_paths)
  AND NOT EXISTS (SELECT 1 FROM catalog_paths p WHERE p.checksum = f.checksum AND p.path = f.canonical_path)
UNION ALL
SELECT DISTINCT 'path_in_two_files', p.checksum, p.path FROM catalog_paths p
WHERE p.path IN (SELECT path FROM catalog_paths GROUP BY path HAVING count(DISTINCT checksum) > 1)
"""
