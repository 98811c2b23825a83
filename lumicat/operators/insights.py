"""Reports over the library: where space is wasted, how scans differ, which
dates and paths are suspicious, and approximate sizes and counts.

Hot contents (one picture copied into every folder) are reduced with
grouped aggregates, which combine map-side before shuffling; per-content
sets are only ever built over bounded domains (the scanned roots).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lumicat.functions.dates import month_text, parse_exif_datetime
from lumicat.functions.exif import exif_dates
from lumicat.functions.media import MEDIA_EXTENSIONS, MEDIA_FILTER_SQL, is_media, suffix
from lumicat.functions.paths import ancestor_dirs, strip_trailing_slashes
from lumicat.functions.text import nfc
from lumicat.operators.layout import under_dirs
from lumicat.operators.objects import annotate_objects, filter_media, pick_readable
from lumicat.operators.store import stored_files

TAG_ORIGINAL = 36867
TAG_DATETIME = 306
MICROS_PER_DAY = 86_400_000_000


def scan_roots(scans: DataFrame) -> DataFrame:
    """Distinct scanned roots without trailing slashes, as (rank, dir) where
    rank orders longer roots first so the innermost root wins."""
    roots = scans.select(strip_trailing_slashes(F.col("root")).alias("dir")).distinct()
    return roots.select((-F.length("dir")).alias("rank"), "dir")


def files_by_root(store: DataFrame, scans: DataFrame) -> DataFrame:
    """Stored files with a known checksum, each with the longest scanned root
    it lies under; files under no root are left out."""
    files = stored_files(store).select("path", "checksum", "size_bytes")
    matched = under_dirs(files, scan_roots(scans))
    return matched.groupBy("path", "checksum", "size_bytes").agg(
        F.min_by("dir", "rank").alias("root"))


def reclaimable_bytes_by_root(store: DataFrame, scans: DataFrame) -> DataFrame:
    """Per root: stored files, and how many of them (and how many bytes) are
    redundant because a file with the same bytes has a smaller path."""
    first = stored_files(store).groupBy("checksum").agg(F.min("path").alias("first_path"))
    owned = files_by_root(store, scans).join(first, "checksum")
    redundant = F.col("path") != F.col("first_path")
    per_root = owned.groupBy("root").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(redundant).alias("redundant_files"),
        F.sum(F.when(redundant, F.coalesce("size_bytes", F.lit(0)))).cast("long").alias("redundant_bytes"))
    return per_root.filter(F.col("redundant_files") > 0).select(
        "root", F.col("files").cast("long"), F.col("redundant_files").cast("long"),
        F.coalesce("redundant_bytes", F.lit(0)).cast("long").alias("redundant_bytes"))


_ROOT_PAIRS = ("flatten(transform(sequence(1, size(roots)), i -> "
               "transform(filter(sequence(1, size(roots)), j -> j > i), "
               "j -> named_struct('root_a', element_at(roots, i), 'root_b', element_at(roots, j)))))")


def duplicates_across_roots(store: DataFrame, scans: DataFrame) -> DataFrame:
    """Per pair of roots, the contents stored under both.

    Each content is reduced to its sorted set of roots, contents are counted
    per distinct root set, and only then are the (bounded) root pairs of each
    set expanded, so no per-content pairs are ever produced.
    """
    owned = files_by_root(store, scans).select("checksum", "root").distinct()
    sets = owned.groupBy("checksum").agg(F.sort_array(F.collect_set("root")).alias("roots"))
    per_set = sets.filter(F.size("roots") >= 2).groupBy("roots").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = per_set.select(F.explode(F.expr(_ROOT_PAIRS)).alias("p"), "n")
    return pairs.groupBy(F.col("p.root_a").alias("root_a"), F.col("p.root_b").alias("root_b")) \
        .agg(F.sum("n").cast("long").alias("contents"))


def capture_month_histogram(files: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Per capture month ('YYYY-MM', null when undated): contents, and those
    with two or more recorded paths."""
    counts = file_paths.groupBy("checksum").agg(F.count(F.lit(1)).alias("n"))
    rows = files.join(counts, "checksum", "left")
    return rows.groupBy(month_text(F.col("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("contents"),
        F.count_if(F.coalesce(F.col("n"), F.lit(0)) >= 2).cast("long").alias("duplicated"))


def extension_breakdown(objects: DataFrame) -> DataFrame:
    """Per lower-cased suffix: distinct paths, whether it is a media type, and
    their size (each path sized by its latest scan, largest row there)."""
    per_path = objects.groupBy("path").agg(
        F.max(F.struct("scan_id", "size_bytes")).alias("latest"))
    rows = per_path.select(suffix(F.col("path")).alias("ext"),
                           F.col("latest.size_bytes").alias("size_bytes"))
    return rows.groupBy("ext").agg(
        F.count(F.lit(1)).alias("paths"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes")).select(
        "ext", F.col("ext").isin(*MEDIA_EXTENSIONS).alias("is_media"),
        "paths", "total_bytes")


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def largest_duplicate_groups(store: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stored contents wasting the most bytes on extra copies."""
    groups = stored_files(store).groupBy("checksum").agg(
        F.count(F.lit(1)).alias("copies"), F.max("size_bytes").alias("size"))
    groups = groups.filter(F.col("copies") >= 2).withColumn(
        "wasted", (F.col("copies") - 1) * F.col("size"))
    top = _ranked_top(groups, [F.col("wasted").desc_nulls_last(), F.col("checksum")], n)
    return top.select("rank", "checksum", F.col("copies").cast("long"),
                      F.col("size").cast("long"), F.col("wasted").cast("long"))


def most_copied_contents(objects: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` contents listed at the most distinct resolved paths."""
    hashed = annotate_objects(objects, with_dates=False)
    places = hashed.groupBy("checksum").agg(
        F.count_distinct("resolved_path").alias("places"))
    top = _ranked_top(places, [F.col("places").desc(), F.col("checksum")], n)
    return top.select("rank", "checksum", F.col("places").cast("long"))


def scan_diff(objects: DataFrame, old_scan: int, new_scan: int, prefix: str) -> DataFrame:
    """Paths under ``prefix`` added, removed, changed or unchanged between two
    scans; a scan's checksum for a path comes from its row with the
    greatest (root_rank, listed_at)."""
    rows = annotate_objects(
        objects.filter(F.col("scan_id").isin(old_scan, new_scan)
                       & F.col("path").startswith(prefix)), with_dates=False)
    def checksum_in(scan: int):
        return F.max_by("checksum", F.when(F.col("scan_id") == scan, F.struct("root_rank", "listed_at")))

    both = rows.groupBy("path").agg(checksum_in(old_scan).alias("old_checksum"),
                                    checksum_in(new_scan).alias("new_checksum"))
    change = (F.when(F.col("old_checksum").isNull(), "added")
              .when(F.col("new_checksum").isNull(), "removed")
              .when(F.col("old_checksum") != F.col("new_checksum"), "changed")
              .otherwise("same"))
    return both.select("path", change.alias("change"), "old_checksum", "new_checksum")


def exif_mtime_disagreement(objects: DataFrame, min_days: int = 365) -> DataFrame:
    """Deduplicated media rows whose valid EXIF time and modification time
    lie more than ``min_days`` apart."""
    dated = pick_readable(annotate_objects(filter_media(objects))).filter(
        F.col("mtime").isNotNull() & F.col("exif_time").isNotNull())
    diff = F.abs(F.expr("timestampdiff(MICROSECOND, exif_time, mtime)"))
    return dated.filter(diff > F.lit(min_days * MICROS_PER_DAY)).select(
        "scan_id", "path", "exif_time", "mtime",
        F.floor(diff / F.lit(MICROS_PER_DAY)).cast("long").alias("days"))


def invalid_exif_dates(objects: DataFrame) -> DataFrame:
    """EXIF date values present in readable objects that do not parse."""
    exif = objects.filter(F.col("content").isNotNull()).select(
        "path", exif_dates(F.col("content")).alias("e"))
    tags = exif.select("path", F.explode(F.array(
        F.struct(F.lit(TAG_ORIGINAL).alias("tag"), F.col("e.exif_original").alias("value")),
        F.struct(F.lit(TAG_DATETIME).alias("tag"), F.col("e.exif_datetime").alias("value")),
    )).alias("t")).select("path", "t.tag", "t.value")
    return (tags.filter(F.col("value").isNotNull() & parse_exif_datetime(F.col("value")).isNull())
            .distinct())


def _collisions(paths: DataFrame, key, key_name: str) -> DataFrame:
    keyed = paths.select("path").distinct().select(key(F.col("path")).alias(key_name), "path")
    return (keyed.groupBy(key_name)
            .agg(F.sort_array(F.collect_list("path")).alias("variants"),
                 F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") >= 2))


def unicode_path_collisions(objects: DataFrame, store_entries: DataFrame) -> DataFrame:
    """Distinct paths that become equal under NFC normalization."""
    paths = (objects.select("path")
             .unionByName(objects.select(F.col("resolved_path").alias("path")))
             .unionByName(store_entries.select("path")))
    return _collisions(paths, nfc, "normalized")


def case_path_collisions(store_entries: DataFrame) -> DataFrame:
    """Distinct stored paths that become equal when lower-cased."""
    return _collisions(store_entries.select("path"), F.lower, "lowered")


def scan_statistics(scans: DataFrame, objects: DataFrame) -> DataFrame:
    """Per scanned root: rows, distinct paths, media paths, unreadable paths
    and bytes read; roots that listed nothing get zeros."""
    per_path = objects.groupBy("scan_id", "root_rank", "path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("content").isNull()).alias("unreadable"),
        F.sum(F.octet_length("content")).alias("bytes"))
    per_root = per_path.groupBy("scan_id", "root_rank").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("paths"),
        F.count_if(is_media(F.col("path"))).alias("media_paths"),
        F.count_if("unreadable").alias("unreadable_paths"),
        F.sum("bytes").alias("bytes_read"))
    roots = scans.select("scan_id", "root_rank", "root").distinct()
    out = roots.join(per_root, ["scan_id", "root_rank"], "left")
    zero = F.lit(0).cast("long")
    return out.select("scan_id", "root_rank", "root",
                      *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
                        for c in ("rows", "paths", "media_paths", "unreadable_paths", "bytes_read")])


def storage_growth_by_month(store: DataFrame) -> DataFrame:
    """Per month, contents first stored then (by smallest mtime) and their
    bytes."""
    files = stored_files(store).filter(F.col("mtime").isNotNull())
    # Smallest mtime first, then the largest size; unknown sizes rank last.
    size_key = F.coalesce(-F.col("size_bytes"), F.lit(2**63 - 1))
    first = files.groupBy("checksum").agg(
        F.min(F.struct("mtime", size_key.alias("k"), "size_bytes")).alias("f"))
    return first.groupBy(month_text(F.col("f.mtime")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_contents"),
        F.coalesce(F.sum("f.size_bytes"), F.lit(0)).cast("long").alias("new_bytes"))


def approx_distinct_contents(objects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per scan, an estimate (HyperLogLog++) of its distinct media contents."""
    hashed = annotate_objects(filter_media(objects), with_dates=False)
    return hashed.groupBy("scan_id").agg(
        F.approx_count_distinct("checksum", rsd).cast("double").alias("approx_contents"))


def approx_size_quantiles(objects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per media extension: rows, and approximate median, 90th and 99th
    percentile content sizes."""
    rows = filter_media(objects).filter(F.col("content").isNotNull()).select(
        suffix(F.col("path")).alias("ext"), F.octet_length("content").cast("long").alias("n_bytes"))
    q = F.percentile_approx("n_bytes", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("ext").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("ext", "n", *[F.col("q")[i].cast("long").alias(c)
                                    for i, c in enumerate(("p50", "p90", "p99"))])


_STORE_FILES_SQL = "(SELECT * FROM store WHERE kind = 'file' AND checksum IS NOT NULL)"
_ROOTS_SQL = """
roots AS (SELECT DISTINCT regexp_replace(root, '/+$', '') AS root FROM scans),
owned AS (
  SELECT f.path, f.checksum, f.size_bytes, arg_max(r.root, length(r.root)) AS root
  FROM (SELECT * FROM store WHERE kind = 'file' AND checksum IS NOT NULL) f
  JOIN roots r ON starts_with(f.path, r.root || '/')
  GROUP BY f.path, f.checksum, f.size_bytes)"""


def _with_store(body: str) -> str:
    from lumicat.operators.store import _BUILD_STORE_BODY_SQL
    return f"WITH {_BUILD_STORE_BODY_SQL},{body}"


RECLAIMABLE_BYTES_BY_ROOT_SQL = _with_store(_ROOTS_SQL + """,
firsts AS (SELECT checksum, min(path) AS first_path FROM store
           WHERE kind = 'file' AND checksum IS NOT NULL GROUP BY checksum)
SELECT o.root, count(*)::BIGINT AS files,
       (count(*) FILTER (WHERE o.path <> f.first_path))::BIGINT AS redundant_files,
       coalesce(sum(coalesce(o.size_bytes, 0)) FILTER (WHERE o.path <> f.first_path), 0)::BIGINT
         AS redundant_bytes
FROM owned o JOIN firsts f USING (checksum)
GROUP BY o.root HAVING count(*) FILTER (WHERE o.path <> f.first_path) > 0""")

DUPLICATES_ACROSS_ROOTS_SQL = _with_store(_ROOTS_SQL + """,
cr AS (SELECT DISTINCT checksum, root FROM owned)
SELECT a.root AS root_a, b.root AS root_b, count(DISTINCT a.checksum)::BIGINT AS contents
FROM cr a JOIN cr b ON a.checksum = b.checksum AND a.root < b.root
GROUP BY a.root, b.root""")

EXTENSION_BREAKDOWN_SQL = f"""
WITH per_path AS (
  SELECT path, arg_max(size_bytes, (scan_id, size_bytes)) AS size_bytes FROM media_objects GROUP BY path)
SELECT lower(regexp_extract(path, '[^/]\\.([^./]+)$', 1)) AS ext,
       bool_or({MEDIA_FILTER_SQL}) AS is_media,
       count(*)::BIGINT AS paths, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM per_path GROUP BY 1"""

LARGEST_DUPLICATE_GROUPS_SQL = _with_store("""
g AS (SELECT checksum, count(*) AS copies, max(size_bytes) AS size
      FROM store WHERE kind = 'file' AND checksum IS NOT NULL GROUP BY checksum HAVING count(*) >= 2)
SELECT (row_number() OVER (ORDER BY (copies - 1) * size DESC NULLS LAST, checksum))::INTEGER AS rank,
       checksum, copies::BIGINT AS copies, size::BIGINT AS size, ((copies - 1) * size)::BIGINT AS wasted
FROM g ORDER BY rank LIMIT 20""")

MOST_COPIED_CONTENTS_SQL = """
WITH g AS (SELECT sha256(content) AS checksum, count(DISTINCT resolved_path) AS places
           FROM media_objects WHERE content IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY places DESC, checksum))::INTEGER AS rank, checksum,
       places::BIGINT AS places
FROM g ORDER BY rank LIMIT 10"""

SCAN_DIFF_SQL = """
WITH per AS (
  SELECT scan_id, path, arg_max(sha256(content), (root_rank, listed_at)) AS checksum
  FROM media_objects
  WHERE content IS NOT NULL AND scan_id IN (1, 2) AND starts_with(path, '/vol/photos/')
  GROUP BY scan_id, path),
o AS (SELECT path, checksum FROM per WHERE scan_id = 1),
n AS (SELECT path, checksum FROM per WHERE scan_id = 2)
SELECT coalesce(o.path, n.path) AS path,
       CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
            WHEN o.checksum <> n.checksum THEN 'changed' ELSE 'same' END AS change,
       o.checksum AS old_checksum, n.checksum AS new_checksum
FROM o FULL JOIN n ON o.path = n.path"""

CASE_PATH_COLLISIONS_SQL = """
WITH p AS (SELECT DISTINCT path FROM store_entries)
SELECT lower(path) AS lowered, list(path ORDER BY path) AS variants, count(*)::BIGINT AS count
FROM p GROUP BY 1 HAVING count(*) >= 2"""

UNICODE_PATH_COLLISIONS_SQL = """
WITH p AS (SELECT path FROM media_objects UNION SELECT resolved_path FROM media_objects
           UNION SELECT path FROM store_entries)
SELECT nfc_normalize(path) AS normalized, list(path ORDER BY path) AS variants, count(*)::BIGINT AS count
FROM p GROUP BY 1 HAVING count(*) >= 2"""

SCAN_STATISTICS_SQL = f"""
WITH s AS (SELECT DISTINCT scan_id, root_rank, root FROM scans),
m AS (SELECT scan_id, root_rank,
             count(*) AS rows, count(DISTINCT path) AS paths,
             count(DISTINCT path) FILTER (WHERE {MEDIA_FILTER_SQL}) AS media_paths,
             count(DISTINCT path) FILTER (WHERE content IS NULL) AS unreadable_paths,
             sum(octet_length(content)) AS bytes_read
      FROM media_objects GROUP BY scan_id, root_rank)
SELECT s.scan_id, s.root_rank, s.root,
       coalesce(m.rows, 0)::BIGINT AS rows, coalesce(m.paths, 0)::BIGINT AS paths,
       coalesce(m.media_paths, 0)::BIGINT AS media_paths,
       coalesce(m.unreadable_paths, 0)::BIGINT AS unreadable_paths,
       coalesce(m.bytes_read, 0)::BIGINT AS bytes_read
FROM s LEFT JOIN m USING (scan_id, root_rank)"""

STORAGE_GROWTH_BY_MONTH_SQL = _with_store("""
f AS (SELECT * FROM store WHERE kind = 'file' AND checksum IS NOT NULL AND mtime IS NOT NULL),
firsts AS (SELECT checksum, min(mtime) AS first FROM f GROUP BY checksum),
sized AS (SELECT x.checksum, x.first, max(f.size_bytes) AS size
          FROM firsts x JOIN f ON f.checksum = x.checksum AND f.mtime = x.first
          GROUP BY x.checksum, x.first)
SELECT strftime(first, '%Y-%m') AS month, count(*)::BIGINT AS new_contents,
       coalesce(sum(size), 0)::BIGINT AS new_bytes
FROM sized GROUP BY 1""")


def duplicate_bytes_by_extension(store: DataFrame) -> DataFrame:
    """Per lower-cased suffix of stored files with known bytes: files, and how
    many of them (and how many bytes) are redundant copies, a copy being
    redundant when a file with the same bytes has a smaller path."""
    files = stored_files(store).select("path", "checksum", "size_bytes")
    first = files.groupBy("checksum").agg(F.min("path").alias("first_path"))
    rows = files.join(first, "checksum").select(
        suffix(F.col("path")).alias("ext"), "size_bytes",
        (F.col("path") != F.col("first_path")).alias("redundant"))
    return rows.groupBy("ext").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("redundant").cast("long").alias("redundant_files"),
        F.coalesce(F.sum(F.when(F.col("redundant"), F.col("size_bytes"))), F.lit(0))
        .cast("long").alias("redundant_bytes"))


def orphan_store_files(store: DataFrame, files: DataFrame, scans: DataFrame) -> DataFrame:
    """Stored files under a scanned root whose bytes are known but belong to
    no catalog content: media the catalog has never indexed."""
    owned = files_by_root(store, scans)
    return (owned.join(files.select("checksum"), "checksum", "left_anti")
            .select("path", "root", "checksum", "size_bytes"))


def plan_summary(plan: DataFrame, store: DataFrame) -> DataFrame:
    """Per action and reason of a plan: rows, bytes that move or are copied
    (the source file's size), and bytes freed where a link replaces a file."""
    sizes = store.filter(F.col("kind") == "file").select("path", "size_bytes")
    src = sizes.select(F.col("path").alias("src"), F.col("size_bytes").alias("src_size"))
    dst = sizes.select(F.col("path").alias("dst"), F.col("size_bytes").alias("dst_size"))
    rows = plan.join(src, "src", "left").join(dst, "dst", "left")
    moved = F.when(F.col("action").isin("move", "copy"), F.col("src_size"))
    freed = F.when(F.col("action").isin("link", "relink"), F.col("dst_size"))
    return rows.groupBy("action", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(moved), F.lit(0)).cast("long").alias("bytes_written"),
        F.coalesce(F.sum(freed), F.lit(0)).cast("long").alias("bytes_freed"))


DUPLICATE_BYTES_BY_EXTENSION_SQL = _with_store("""
f AS (SELECT * FROM store WHERE kind = 'file' AND checksum IS NOT NULL),
firsts AS (SELECT checksum, min(path) AS first_path FROM f GROUP BY checksum)
SELECT lower(regexp_extract(f.path, '[^/]\\.([^./]+)$', 1)) AS ext, count(*)::BIGINT AS files,
       (count(*) FILTER (WHERE f.path <> x.first_path))::BIGINT AS redundant_files,
       coalesce(sum(f.size_bytes) FILTER (WHERE f.path <> x.first_path), 0)::BIGINT AS redundant_bytes
FROM f JOIN firsts x USING (checksum) GROUP BY 1""")

ORPHAN_STORE_FILES_SQL = _with_store(_ROOTS_SQL + """
SELECT path, root, checksum, size_bytes FROM owned
WHERE checksum NOT IN (SELECT checksum FROM catalog_files)""")


def capture_gaps(files: DataFrame, store: DataFrame) -> DataFrame:
    """Per stored content, the calendar months from its capture time to the
    modification time of its oldest stored copy. Large gaps hint at imports
    with a wrong date; undated contents keep a row with null months."""
    oldest = stored_files(store).groupBy("checksum").agg(F.min("mtime").alias("oldest_mtime"))

    def months(time):
        return F.year(time) * 12 + F.month(time)

    return files.join(oldest, "checksum").select(
        "checksum", F.col("timestamp").alias("captured_at"), "oldest_mtime",
        (months("oldest_mtime") - months("timestamp")).cast("long").alias("months"))


def silent_changes(objects: DataFrame) -> DataFrame:
    """Files read with different bytes under one modification time, with all
    their checksums and the first one read: a sign of damage that a backup
    would spread."""
    read = objects.filter(F.col("content").isNotNull() & F.col("mtime").isNotNull()).select(
        F.col("resolved_path").alias("path"), "mtime", F.sha2("content", 256).alias("checksum"),
        F.struct("scan_id", "listed_at").alias("seen"))
    versions = read.groupBy("path", "mtime", "checksum").agg(F.min("seen").alias("seen"))
    return versions.groupBy("path", "mtime").agg(
        F.sort_array(F.collect_list("checksum")).alias("checksums"),
        F.min_by("checksum", F.struct("seen", "checksum")).alias("first_checksum")).filter(F.size("checksums") > 1)


def single_root_contents(store: DataFrame, scans: DataFrame) -> DataFrame:
    """Contents whose stored files all lie under one scanned root, which are
    lost with that drive. A root inside another is the same place, and files
    under no root share one further place, null."""
    roots = scan_roots(scans).select("dir", F.col("dir").alias("root"))
    # Of nested roots the outermost is the smallest string.
    placed = (stored_files(store).withColumn("dir", F.explode_outer(ancestor_dirs(F.col("path"))))
              .join(roots, "dir", "left")
              .groupBy("checksum", "path", "size_bytes").agg(F.struct(F.min("root").alias("root")).alias("place")))
    return (placed.groupBy("checksum").agg(
        F.min("place").alias("place"), F.max("place").alias("other"), F.count(F.lit(1)).alias("copies"),
        F.min("path").alias("path"), F.max("size_bytes").alias("size_bytes"))
        .filter(F.col("place") == F.col("other"))
        .select("checksum", "place.root", "copies", "path", "size_bytes"))


CAPTURE_GAPS_SQL = _with_store("""
o AS (SELECT checksum, min(mtime) AS oldest_mtime FROM store WHERE kind = 'file' GROUP BY checksum)
SELECT f.checksum, f.timestamp AS captured_at, o.oldest_mtime,
       datediff('month', f.timestamp, o.oldest_mtime) AS months
FROM catalog_files f JOIN o USING (checksum)""")

SILENT_CHANGES_SQL = """
WITH r AS (SELECT resolved_path AS path, mtime, sha256(content) AS c, scan_id, listed_at
           FROM media_objects WHERE content IS NOT NULL AND mtime IS NOT NULL)
SELECT path, mtime, list_sort(list(DISTINCT c)) AS checksums,
       first(c ORDER BY scan_id, listed_at, c) AS first_checksum
FROM r GROUP BY path, mtime HAVING count(DISTINCT c) > 1"""

SINGLE_ROOT_CONTENTS_SQL = _with_store("""
f AS (SELECT *, (SELECT min(regexp_replace(s.root, '/+$', '')) FROM scans s
                 WHERE starts_with(store.path, regexp_replace(s.root, '/+$', '') || '/')) AS root
      FROM store WHERE kind = 'file' AND checksum IS NOT NULL)
SELECT checksum, min(root) AS root, count(*) AS copies, min(path) AS path, max(size_bytes) AS size_bytes
FROM f GROUP BY checksum HAVING count(DISTINCT coalesce(root, 'none')) = 1""")
