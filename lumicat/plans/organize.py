"""Plans that keep one physical copy per content and link the others to it.

Each content gets a head row (``seq`` 0): ``keep`` when its survivor is
already at the canonical path, ``move`` when it is elsewhere, ``skip`` with
reason ``no_source`` when no stored file has its bytes. Every other
unflagged recorded path of a content with a source gets one row, numbered
from 1 by path: ``link`` when it is a file with the content's bytes,
``relink`` when it is a link (working or dangling), ``skip`` with reason
``changed`` when its bytes differ and ``missing`` when nothing is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lumicat.operators.catalog import duplicate_groups
from lumicat.operators.layout import best_stored_copy
from lumicat.operators.numbering import number_within

PLAN_COLUMNS = ["checksum", "seq", "action", "src", "dst", "reason"]


def _layout_plan(contents: DataFrame, file_paths: DataFrame, store: DataFrame,
                 states: DataFrame) -> DataFrame:
    """``contents``: (checksum, c) of the contents to plan."""
    best = best_stored_copy(contents, file_paths, store).select(
        "checksum", F.col("path").alias("s"))
    heads = contents.join(best, "checksum", "left")
    no_source = F.col("s").isNull()
    at_c = F.col("s") == F.col("c")
    head = heads.select(
        "checksum", F.lit(0).alias("seq"),
        F.when(no_source, "skip").when(at_c, "keep").otherwise("move").alias("action"),
        F.when(no_source, F.lit(None).cast("string")).otherwise(F.col("s")).alias("src"),
        F.col("c").alias("dst"),
        F.when(no_source, "no_source").alias("reason"))

    sourced = heads.filter(~no_source).select("checksum", "c", "s")
    unflagged = (file_paths.filter(~F.col("is_symlink")).select("checksum", "path")
                 .dropDuplicates(["checksum", "path"]))
    current = store.filter(F.col("kind") == "file").select(
        "path", F.col("checksum").alias("stored_checksum"))
    others = (unflagged.join(sourced, "checksum")
              .filter((F.col("path") != F.col("s")) & (F.col("path") != F.col("c")))
              .join(states.select("path", "state"), "path", "left")
              .join(current, "path", "left"))
    same_bytes = F.col("stored_checksum") == F.col("checksum")
    action = (F.when((F.col("state") == "file") & same_bytes, "link")
              .when(F.col("state") == "file", "skip")
              .when(F.col("state").isin("link", "dangling"), "relink")
              .otherwise("skip"))
    reason = (F.when((F.col("state") == "file") & same_bytes, F.lit(None).cast("string"))
              .when(F.col("state") == "file", "changed")
              .when(F.col("state").isin("link", "dangling"), F.lit(None).cast("string"))
              .otherwise("missing"))
    rows = others.select("checksum", action.alias("action"),
                         F.when(action.isin("link", "relink"), F.col("c")).alias("src"),
                         F.col("path").alias("dst"), reason.alias("reason"))
    rows = number_within(rows, ["checksum"], ["dst"], start=1)
    return head.unionByName(rows.select(*PLAN_COLUMNS))


def plan_organize(resolved: DataFrame, file_paths: DataFrame, store: DataFrame,
                  states: DataFrame) -> DataFrame:
    """Plan for every content, toward the canonical paths of ``resolved``
    (the output of ``resolve_destinations``). ``states`` is the
    ``path_state`` of the recorded paths."""
    contents = resolved.select("checksum", F.col("canonical_path").alias("c"))
    return _layout_plan(contents, file_paths, store, states)


def plan_deduplicate(files: DataFrame, file_paths: DataFrame, store: DataFrame,
                     states: DataFrame) -> DataFrame:
    """The same plan for duplicate groups only (checksums with two unflagged
    locations and a files row), toward the current canonical paths."""
    groups = duplicate_groups(file_paths).select("checksum")
    contents = files.join(groups, "checksum", "left_semi").select(
        "checksum", F.col("canonical_path").alias("c"))
    return _layout_plan(contents, file_paths, store, states)


def _layout_plan_sql(contents_body: str) -> str:
    """DuckDB statement of a layout plan; ``contents_body`` defines the CTE
    ``k`` (checksum, c) of the contents to plan."""
    from lumicat.operators.layout import best_copy_sql
    from lumicat.operators.store import _BUILD_STORE_BODY_SQL, _CHAINS_BODY_SQL
    return f"""WITH RECURSIVE {_BUILD_STORE_BODY_SQL},{_CHAINS_BODY_SQL},{contents_body},
{best_copy_sql('k')},
st AS (SELECT p.path,
              CASE WHEN x.kind = 'file' THEN 'file'
                   WHEN x.kind = 'link' AND c.status = 'file' THEN 'link'
                   WHEN x.kind = 'link' THEN 'dangling' ELSE 'missing' END AS state,
              CASE WHEN x.kind = 'file' THEN x.checksum END AS stored_checksum
       FROM (SELECT DISTINCT path FROM catalog_paths) p
       LEFT JOIN store x ON x.path = p.path LEFT JOIN chains c ON c.path = p.path),
head AS (SELECT k.checksum, 0 AS seq,
                CASE WHEN b.path IS NULL THEN 'skip' WHEN b.path = k.c THEN 'keep' ELSE 'move' END AS action,
                CASE WHEN b.path IS NULL THEN NULL WHEN b.path = k.c THEN k.c ELSE b.path END AS src,
                k.c AS dst, CASE WHEN b.path IS NULL THEN 'no_source' END AS reason
         FROM k LEFT JOIN best b USING (checksum)),
oth AS (SELECT DISTINCT r.checksum, r.path, b.c,
               CASE WHEN st.state = 'file' AND st.stored_checksum = r.checksum THEN 'link'
                    WHEN st.state = 'file' THEN 'skip'
                    WHEN st.state IN ('link', 'dangling') THEN 'relink' ELSE 'skip' END AS action,
               CASE WHEN st.state = 'file' AND st.stored_checksum = r.checksum THEN NULL
                    WHEN st.state = 'file' THEN 'changed'
                    WHEN st.state IN ('link', 'dangling') THEN NULL ELSE 'missing' END AS reason
        FROM catalog_paths r JOIN best b ON b.checksum = r.checksum
        LEFT JOIN st ON st.path = r.path
        WHERE NOT r.is_symlink AND r.path <> b.path AND r.path <> b.c)
SELECT checksum, seq::INTEGER AS seq, action, src, dst, reason FROM head
UNION ALL
SELECT checksum, (row_number() OVER (PARTITION BY checksum ORDER BY path))::INTEGER AS seq, action,
       CASE WHEN action IN ('link', 'relink') THEN c END AS src, path AS dst, reason
FROM oth"""


def _organize_contents_sql() -> str:
    from lumicat.operators.layout import _RESOLVE_BODY_SQL
    return f"{_RESOLVE_BODY_SQL},\nk AS (SELECT checksum, canonical_path AS c FROM resolved)"


PLAN_ORGANIZE_SQL = _layout_plan_sql(_organize_contents_sql())

PLAN_DEDUPLICATE_SQL = _layout_plan_sql("""
k AS (SELECT checksum, canonical_path AS c FROM catalog_files
      WHERE checksum IN (SELECT checksum FROM catalog_paths WHERE NOT is_symlink
                         GROUP BY checksum HAVING count(*) > 1))""")
