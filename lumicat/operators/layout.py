"""Where each content should live: dated destinations, preferred copies,
clash-free canonical paths, and the stored copy that survives.

Directory matching never uses a theta join: each path is expanded to its
ancestor directories and equi-joined with the (normalized) directory list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from lumicat.functions.paths import (ancestor_dirs, basename, strip_trailing_slashes,
                                     with_checksum_tag)
from lumicat.operators.store import stored_files
from lumicat.session import cut_lineage

# Widths of the checksum tag tried, in turn, when renaming a clashing path.
RENAME_WIDTHS = (12, 16, 64)


def dated_path_expr(timestamp, canonical_path, target: str, as_of: dt.date):
    """``<target>/<year>/<MM>/<name>``; a null time uses ``as_of``."""
    t = F.coalesce(timestamp, F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz"))
    root = target.rstrip("/")
    return F.concat(F.lit(root + "/"), F.year(t).cast("string"), F.lit("/"),
                    F.lpad(F.month(t).cast("string"), 2, "0"), F.lit("/"),
                    basename(canonical_path))


def dated_path(files: DataFrame, target: str, as_of: dt.date) -> DataFrame:
    """Each content's dated destination, name clashes left as they are."""
    return files.select("checksum", dated_path_expr(
        F.col("timestamp"), F.col("canonical_path"), target, as_of).alias("dated_path"))


def destination_conflicts(files: DataFrame, target: str, as_of: dt.date) -> DataFrame:
    """Dated destinations that two or more contents would share."""
    return (dated_path(files, target, as_of).groupBy("dated_path")
            .agg(F.count(F.lit(1)).alias("contents"),
                 F.sort_array(F.collect_list("checksum")).alias("checksums"))
            .filter(F.col("contents") >= 2))


def normalized_dirs(dirs: DataFrame, rank_col: str = "rank", dir_col: str = "dir") -> DataFrame:
    """(rank, dir) with trailing slashes removed."""
    return dirs.select(F.col(rank_col).alias("rank"),
                       strip_trailing_slashes(F.col(dir_col)).alias("dir"))


def under_dirs(rows: DataFrame, dirs: DataFrame) -> DataFrame:
    """Rows whose ``path`` lies under one of ``dirs`` (rank, dir), one output
    row per matching directory, with its ``rank`` and ``dir``."""
    expanded = rows.withColumn("dir", F.explode(ancestor_dirs(F.col("path"))))
    return expanded.join(dirs, "dir")


def preferred_match(files: DataFrame, store: DataFrame, preferred_dirs: DataFrame) -> DataFrame:
    """Per content, the stored file with its bytes in the best-ranked
    preferred directory (smallest path there); contents without one are
    absent."""
    cand = stored_files(store).select("checksum", "path")
    matched = under_dirs(cand, normalized_dirs(preferred_dirs))
    best = matched.groupBy("checksum").agg(F.min(F.struct("rank", "path")).alias("b"))
    return (best.join(files.select("checksum"), "checksum", "left_semi")
            .select("checksum", F.col("b.rank").alias("rank"),
                    F.col("b.path").alias("preferred_path")))


def resolve_destinations(files: DataFrame, store: DataFrame, preferred_dirs: DataFrame,
                         target: str, as_of: dt.date) -> DataFrame:
    """Each content's new canonical path: its preferred match, else its dated
    path. A path wanted by several contents goes to the one whose preferred
    path it is, else to the one already there, else to the smallest
    checksum; the others are renamed with a checksum tag, widened while the
    new name still clashes. No content is dropped."""
    pm = preferred_match(files, store, preferred_dirs)
    base = files.join(pm, "checksum", "left")
    wanted = F.coalesce(F.col("preferred_path"),
                        dated_path_expr(F.col("timestamp"), F.col("canonical_path"), target, as_of))
    props = cut_lineage(base.select(
        "checksum", "timestamp", wanted.alias("wanted"),
        F.col("preferred_path").isNotNull().alias("is_pref"),
        (wanted == F.col("canonical_path")).alias("is_current")))
    priority = F.struct((~F.col("is_pref")).alias("a"), (~F.col("is_current")).alias("b"),
                        F.col("checksum").alias("c"))
    # Each choice is stored, as all later ones read it several times.
    winners = cut_lineage(props.groupBy("wanted").agg(F.min_by("checksum", priority).alias("checksum")))
    assigned = winners.select("checksum", F.col("wanted").alias("canonical_path"))
    pending = cut_lineage(props.join(winners.select("checksum"), "checksum", "left_anti")
                          .select("checksum", "wanted"))
    for i, width in enumerate(RENAME_WIDTHS):
        cand = pending.withColumn("canonical_path",
                                  with_checksum_tag(F.col("wanted"), F.col("checksum"), width))
        if i == len(RENAME_WIDTHS) - 1:
            assigned = assigned.unionByName(cand.select("checksum", "canonical_path"))
            break
        repeated = (cand.groupBy("canonical_path").agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") > 1).select("canonical_path"))
        free = cut_lineage(cand.join(assigned.select("canonical_path"), "canonical_path", "left_anti")
                           .join(repeated, "canonical_path", "left_anti"))
        assigned = assigned.unionByName(free.select("checksum", "canonical_path"))
        pending = pending.join(free.select("checksum"), "checksum", "left_anti")
    return props.select("checksum", "timestamp").join(assigned, "checksum")


def free_destinations(wanted: DataFrame, taken: DataFrame) -> DataFrame:
    """``(checksum, dst)`` for ``wanted`` (checksum, wanted): the wanted path if no
    path of ``taken`` has it, for the smallest checksum that wants it. The others
    get a checksum tag, widened while the name is still not free."""
    open_paths = cut_lineage(wanted.groupBy("wanted").agg(F.min("checksum").alias("checksum")).join(
        taken.select(F.col("path").alias("wanted")), "wanted", "left_anti"))
    placed = open_paths.select("checksum", F.col("wanted").alias("dst"))
    pending = wanted.join(placed, "checksum", "left_anti")
    for width in RENAME_WIDTHS:
        tagged = pending.withColumn("dst", with_checksum_tag(F.col("wanted"), F.col("checksum"), width))
        if width != RENAME_WIDTHS[-1]:
            used = taken.select(F.col("path").alias("dst")).unionByName(placed.select("dst")).unionByName(
                tagged.groupBy("dst").count().filter("count > 1").select("dst"))
            tagged = cut_lineage(tagged.join(used, "dst", "left_anti"))
        placed = placed.unionByName(tagged.select("checksum", "dst"))
        pending = pending.join(tagged.select("checksum"), "checksum", "left_anti")
    return placed


def best_stored_copy(contents: DataFrame, file_paths: DataFrame, store: DataFrame) -> DataFrame:
    """Per content (checksum, c), the stored file with its bytes that ranks
    first: the one at ``c``; then one recorded unflagged for the content;
    then any other; ties by smallest path. Returns (checksum, path, c).

    Ranks come from joins on (checksum, path) and a grouped ``min``, so a
    content with very many copies is reduced map-side, never in one task.
    """
    cand = stored_files(store).select("checksum", "path")
    at_c = contents.select("checksum", F.col("c").alias("path"), F.lit(True).alias("at_c"))
    recorded = (file_paths.filter(~F.col("is_symlink")).select("checksum", "path")
                .dropDuplicates(["checksum", "path"]).withColumn("recorded", F.lit(True)))
    ranked = (cand.join(at_c, ["checksum", "path"], "left")
              .join(recorded, ["checksum", "path"], "left")
              .select("checksum", "path",
                      F.when(F.col("at_c"), 0).when(F.col("recorded"), 1).otherwise(2).alias("tier")))
    best = ranked.groupBy("checksum").agg(F.min(F.struct("tier", "path")).alias("b"))
    return best.join(contents.select("checksum", "c"), "checksum").select(
        "checksum", F.col("b.path").alias("path"), "c")


def pick_survivor(resolved: DataFrame, file_paths: DataFrame, store: DataFrame) -> DataFrame:
    """Per content, the stored copy that becomes or stays canonical, given
    the new canonical paths in ``resolved``."""
    contents = resolved.select("checksum", F.col("canonical_path").alias("c"))
    best = best_stored_copy(contents, file_paths, store)
    return best.select("checksum", F.col("path").alias("survivor"),
                       (F.col("path") == F.col("c")).alias("at_canonical"))


def pick_restore_source(files: DataFrame, file_paths: DataFrame, store: DataFrame) -> DataFrame:
    """Per content, the stored file reverting copies from."""
    contents = files.select("checksum", F.col("canonical_path").alias("c"))
    return best_stored_copy(contents, file_paths, store).select(
        "checksum", F.col("path").alias("source"))


def unindexed_preferred_files(store: DataFrame, file_paths: DataFrame,
                              preferred_dirs: DataFrame) -> DataFrame:
    """Stored files under preferred directories that the catalog does not
    record at all."""
    files = store.filter(F.col("kind") == "file").select("path", "checksum")
    matched = under_dirs(files, normalized_dirs(preferred_dirs))
    best = matched.groupBy("path").agg(F.min("rank").alias("rank"),
                                       F.first("checksum").alias("checksum"))
    return best.join(file_paths.select("path"), "path", "left_anti") \
        .select("path", "rank", "checksum")


# DuckDB statements of the same results, for target '/vol/library' and
# as_of 2026-01-10; tests compare the operators with them.
_DATED_SQL = ("'/vol/library/' || year(coalesce(f.timestamp, TIMESTAMP '2026-01-10'))::VARCHAR || '/' "
              "|| lpad(month(coalesce(f.timestamp, TIMESTAMP '2026-01-10'))::VARCHAR, 2, '0') || '/' "
              "|| regexp_extract(f.canonical_path, '([^/]*)$', 1)")

DATED_PATH_SQL = f"SELECT f.checksum, {_DATED_SQL} AS dated_path FROM catalog_files f"

DESTINATION_CONFLICTS_SQL = f"""
SELECT dated_path, count(*)::BIGINT AS contents, list(checksum ORDER BY checksum) AS checksums
FROM ({DATED_PATH_SQL}) GROUP BY dated_path HAVING count(*) >= 2"""

_PREFERRED_BODY_SQL = """
d AS (SELECT rank, regexp_replace(dir, '/+$', '') AS dir FROM preferred_dirs),
m AS (SELECT s.checksum, d.rank, s.path FROM store s JOIN d ON starts_with(s.path, d.dir || '/')
      WHERE s.kind = 'file' AND s.checksum IN (SELECT checksum FROM catalog_files)),
pm AS (SELECT checksum, rank, min(path) AS preferred_path FROM m
       WHERE (checksum, rank) IN (SELECT (checksum, min(rank)) FROM m GROUP BY checksum)
       GROUP BY checksum, rank)"""


def _store_sql() -> str:
    from lumicat.operators.store import _BUILD_STORE_BODY_SQL
    return _BUILD_STORE_BODY_SQL


PREFERRED_MATCH_SQL = f"WITH {_store_sql()},{_PREFERRED_BODY_SQL}\nSELECT * FROM pm"

_RESOLVE_BODY_SQL = f"""{_PREFERRED_BODY_SQL},
p AS (SELECT f.checksum, f.timestamp, f.canonical_path AS cur,
             coalesce(pm.preferred_path, {_DATED_SQL}) AS wanted,
             pm.preferred_path IS NOT NULL AS is_pref
      FROM catalog_files f LEFT JOIN pm USING (checksum)),
w AS (SELECT *, row_number() OVER (PARTITION BY wanted
                                   ORDER BY is_pref DESC, (wanted = cur) DESC, checksum) AS rn FROM p),
parts AS (SELECT checksum, wanted,
                 regexp_extract(regexp_extract(wanted, '([^/]*)$', 1), '^.+(\\.[^.]*)$', 1) AS sfx
          FROM w WHERE rn > 1),
l12 AS (SELECT checksum, wanted, sfx,
               left(wanted, length(wanted) - length(sfx)) || '-' || left(checksum, 12) || sfx AS cand
        FROM parts),
ok12 AS (SELECT checksum, cand FROM l12
         WHERE cand NOT IN (SELECT wanted FROM w WHERE rn = 1)
           AND cand IN (SELECT cand FROM l12 GROUP BY cand HAVING count(*) = 1)),
l16 AS (SELECT checksum, wanted, sfx,
               left(wanted, length(wanted) - length(sfx)) || '-' || left(checksum, 16) || sfx AS cand
        FROM parts WHERE checksum NOT IN (SELECT checksum FROM ok12)),
ok16 AS (SELECT checksum, cand FROM l16
         WHERE cand NOT IN (SELECT wanted FROM w WHERE rn = 1) AND cand NOT IN (SELECT cand FROM ok12)
           AND cand IN (SELECT cand FROM l16 GROUP BY cand HAVING count(*) = 1)),
l64 AS (SELECT checksum, left(wanted, length(wanted) - length(sfx)) || '-' || checksum || sfx AS cand
        FROM parts WHERE checksum NOT IN (SELECT checksum FROM ok12 UNION ALL SELECT checksum FROM ok16)),
resolved AS (
  SELECT p.checksum, p.timestamp,
         coalesce((SELECT wanted FROM w WHERE w.checksum = p.checksum AND rn = 1),
                  (SELECT cand FROM ok12 WHERE ok12.checksum = p.checksum),
                  (SELECT cand FROM ok16 WHERE ok16.checksum = p.checksum),
                  (SELECT cand FROM l64 WHERE l64.checksum = p.checksum)) AS canonical_path
  FROM p)"""

RESOLVE_DESTINATIONS_SQL = f"WITH {_store_sql()},{_RESOLVE_BODY_SQL}\nSELECT * FROM resolved"

CANONICAL_UNIQUENESS_CHECK_SQL = f"""WITH {_store_sql()},{_RESOLVE_BODY_SQL}
SELECT canonical_path, count(*)::BIGINT AS contents FROM resolved GROUP BY 1 HAVING count(*) >= 2"""


def best_copy_sql(contents: str) -> str:
    """Body ranking stored copies for the contents CTE named ``contents``
    (checksum, c); defines ``best`` (checksum, path, c)."""
    return f"""
cand AS (SELECT s.checksum, s.path, k.c,
                CASE WHEN s.path = k.c THEN 0
                     WHEN EXISTS (SELECT 1 FROM catalog_paths r WHERE r.checksum = s.checksum
                                  AND r.path = s.path AND NOT r.is_symlink) THEN 1 ELSE 2 END AS tier
         FROM store s JOIN {contents} k ON k.checksum = s.checksum
         WHERE s.kind = 'file' AND s.checksum IS NOT NULL),
best AS (SELECT checksum, arg_min(path, (tier, path)) AS path, any_value(c) AS c
         FROM cand GROUP BY checksum)"""


PICK_SURVIVOR_SQL = f"""WITH {_store_sql()},{_RESOLVE_BODY_SQL},
k AS (SELECT checksum, canonical_path AS c FROM resolved),{best_copy_sql('k')}
SELECT checksum, path AS survivor, path = c AS at_canonical FROM best"""

PICK_RESTORE_SOURCE_SQL = f"""WITH {_store_sql()},
k AS (SELECT checksum, canonical_path AS c FROM catalog_files),{best_copy_sql('k')}
SELECT checksum, path AS source FROM best"""

UNINDEXED_PREFERRED_FILES_SQL = f"""WITH {_store_sql()},
d AS (SELECT rank, regexp_replace(dir, '/+$', '') AS dir FROM preferred_dirs)
SELECT s.path, min(d.rank) AS rank, any_value(s.checksum) AS checksum
FROM store s JOIN d ON starts_with(s.path, d.dir || '/')
WHERE s.kind = 'file' AND s.path NOT IN (SELECT path FROM catalog_paths)
GROUP BY s.path"""
