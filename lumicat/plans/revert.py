"""Plans that make every recorded path a real file again.

Each recorded path of a content gets one row: ``keep`` when it already is a
file with the content's bytes (or is the restore source), ``copy`` from the
restore source when it is a link, dangling or missing, ``skip`` with reason
``changed`` when its bytes differ, and ``skip`` with reason ``no_source``
when no stored file has the content's bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lumicat.operators.layout import pick_restore_source
from lumicat.operators.numbering import number_within
from lumicat.plans.organize import PLAN_COLUMNS
from lumicat.session import cut_lineage


def _revert_rows(files: DataFrame, file_paths: DataFrame, store: DataFrame,
                 states: DataFrame, sources: DataFrame) -> DataFrame:
    # One join by checksum, so that a content with very many paths can be split.
    contents = cut_lineage(files.select("checksum").join(sources, "checksum", "left"))
    current = store.filter(F.col("kind") == "file").select(
        "path", F.col("checksum").alias("stored_checksum"))
    rows = (file_paths.select("checksum", "path").join(contents, "checksum")
            .join(states.select("path", "state"), "path", "left")
            .join(current, "path", "left"))
    same_bytes = (F.col("state") == "file") & (F.col("stored_checksum") == F.col("checksum"))
    action = (F.when(F.col("source").isNull(), "skip")
              .when((F.col("path") == F.col("source")) | same_bytes, "keep")
              .when(F.col("state") == "file", "skip")
              .otherwise("copy"))
    reason = (F.when(F.col("source").isNull(), "no_source")
              .when((F.col("path") == F.col("source")) | same_bytes, F.lit(None).cast("string"))
              .when(F.col("state") == "file", "changed"))
    src = (F.when(action == "keep", F.col("path"))
           .when(action == "copy", F.col("source")))
    return rows.select("checksum", action.alias("action"), src.alias("src"),
                       F.col("path").alias("dst"), reason.alias("reason"))


def plan_revert(files: DataFrame, file_paths: DataFrame, store: DataFrame,
                states: DataFrame) -> DataFrame:
    """Plan copying every recorded path back from its content's restore
    source; ``seq`` numbers a content's rows by path from 0."""
    sources = pick_restore_source(files, file_paths, store)
    rows = _revert_rows(files, file_paths, store, states, sources)
    return number_within(rows, ["checksum"], ["dst"]).select(*PLAN_COLUMNS)


def plan_recovery(files: DataFrame, file_paths: DataFrame, store: DataFrame,
                  states: DataFrame) -> DataFrame:
    """Repair an interrupted run: first ``relink`` every flagged path that is
    missing or dangling to the restore source, then the revert plan. A
    content's relink rows come first in ``seq``, then its revert rows."""
    sources = cut_lineage(pick_restore_source(files, file_paths, store))
    broken = states.filter(F.col("state").isin("missing", "dangling")).select("path")
    relinks = (file_paths.filter(F.col("is_symlink"))
               .join(broken, "path", "left_semi")
               .join(sources, "checksum")
               .select("checksum", F.lit("relink").alias("action"),
                       F.col("source").alias("src"), F.col("path").alias("dst"),
                       F.lit(None).cast("string").alias("reason"), F.lit(0).alias("phase")))
    reverts = _revert_rows(files, file_paths, store, states, sources).withColumn("phase", F.lit(1))
    rows = relinks.unionByName(reverts)
    return number_within(rows, ["checksum"], ["phase", "dst"]).select(*PLAN_COLUMNS)


def _revert_sql(with_relinks: bool) -> str:
    from lumicat.operators.layout import best_copy_sql
    from lumicat.operators.store import _BUILD_STORE_BODY_SQL, _CHAINS_BODY_SQL
    relinks = """
rl AS (SELECT DISTINCT r.checksum, 'relink' AS action, b.path AS src, r.path AS dst,
              NULL::VARCHAR AS reason, 0 AS phase
       FROM catalog_paths r JOIN best b ON b.checksum = r.checksum JOIN st ON st.path = r.path
       WHERE r.is_symlink AND st.state IN ('missing', 'dangling')),""" if with_relinks else """
rl AS (SELECT NULL::VARCHAR AS checksum, NULL::VARCHAR AS action, NULL::VARCHAR AS src,
              NULL::VARCHAR AS dst, NULL::VARCHAR AS reason, 0 AS phase WHERE false),"""
    return f"""WITH RECURSIVE {_BUILD_STORE_BODY_SQL},{_CHAINS_BODY_SQL},
k AS (SELECT checksum, canonical_path AS c FROM catalog_files),{best_copy_sql('k')},
st AS (SELECT p.path,
              CASE WHEN x.kind = 'file' THEN 'file'
                   WHEN x.kind = 'link' AND c.status = 'file' THEN 'link'
                   WHEN x.kind = 'link' THEN 'dangling' ELSE 'missing' END AS state,
              CASE WHEN x.kind = 'file' THEN x.checksum END AS stored_checksum
       FROM (SELECT DISTINCT path FROM catalog_paths) p
       LEFT JOIN store x ON x.path = p.path LEFT JOIN chains c ON c.path = p.path),{relinks}
rv AS (SELECT DISTINCT r.checksum,
              CASE WHEN b.path IS NULL THEN 'skip'
                   WHEN r.path = b.path OR (st.state = 'file' AND st.stored_checksum = r.checksum) THEN 'keep'
                   WHEN st.state = 'file' THEN 'skip' ELSE 'copy' END AS action,
              CASE WHEN b.path IS NULL THEN NULL
                   WHEN r.path = b.path OR (st.state = 'file' AND st.stored_checksum = r.checksum) THEN r.path
                   WHEN st.state = 'file' THEN NULL ELSE b.path END AS src,
              r.path AS dst,
              CASE WHEN b.path IS NULL THEN 'no_source'
                   WHEN r.path = b.path OR (st.state = 'file' AND st.stored_checksum = r.checksum) THEN NULL
                   WHEN st.state = 'file' THEN 'changed' END AS reason,
              1 AS phase
       FROM catalog_paths r JOIN catalog_files f ON f.checksum = r.checksum
       LEFT JOIN best b ON b.checksum = r.checksum LEFT JOIN st ON st.path = r.path),
allr AS (SELECT * FROM rl UNION ALL SELECT * FROM rv)
SELECT checksum, (row_number() OVER (PARTITION BY checksum ORDER BY phase, dst) - 1)::INTEGER AS seq,
       action, src, dst, reason
FROM allr"""


PLAN_REVERT_SQL = _revert_sql(False)
PLAN_RECOVERY_SQL = _revert_sql(True)
