"""Checks of the laws plans must keep. Each returns findings; an empty
result means the law holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from lumicat.operators.store import BUILD_STORE_SQL, STORE_COLUMNS, stored_files
from lumicat.plans.apply import apply_plan
from lumicat.plans.organize import PLAN_ORGANIZE_SQL
from lumicat.session import cut_lineage


def canonical_uniqueness_check(resolved: DataFrame) -> DataFrame:
    """Canonical paths held by two or more contents."""
    return (resolved.groupBy("canonical_path").agg(F.count(F.lit(1)).alias("contents"))
            .filter(F.col("contents") >= 2))


def plan_safety_check(store_before: DataFrame, plan: DataFrame, store_after: DataFrame) -> DataFrame:
    """Contents that had a stored file before the plan and none after, and
    contents with a planned link whose target is not a file with their
    bytes afterwards."""
    before = stored_files(store_before).select("checksum").distinct()
    after = stored_files(store_after).select("checksum", "path")
    lost = before.join(after.select("checksum"), "checksum", "left_anti")
    links = plan.filter(F.col("action").isin("link", "relink")).select(
        "checksum", F.col("src").alias("path")).distinct()
    broken = links.join(after, ["checksum", "path"], "left_anti").select("checksum")
    return lost.unionByName(broken).distinct()


def store_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Paths whose row differs between two stores or exists in only one."""
    cols = STORE_COLUMNS[1:]
    left = a.select("path", F.struct(*cols).alias("ra"))
    right = b.select("path", F.struct(*cols).alias("rb"))
    joined = left.join(right, "path", "full")
    differs = ~F.col("ra").eqNullSafe(F.col("rb"))
    return joined.filter(differs).select(
        "path", F.col("ra").isNotNull().alias("in_once"), F.col("rb").isNotNull().alias("in_twice"))


def plan_idempotence_check(store: DataFrame, plan: DataFrame, link_mtime: dt.datetime) -> DataFrame:
    """Paths where applying the plan twice differs from applying it once."""
    once = cut_lineage(apply_plan(store, plan, link_mtime))
    twice = apply_plan(once, plan, link_mtime)
    return store_differences(once, twice)


def round_trip_findings(file_paths: DataFrame, store_before: DataFrame,
                        store_after: DataFrame) -> DataFrame:
    """Recorded paths that were files with known bytes before and are not
    files with the same bytes afterwards."""
    paths = file_paths.select("path").distinct()
    before = stored_files(store_before).select("path", F.col("checksum").alias("checksum_before"))
    after = store_after.filter(F.col("kind") == "file").select(
        "path", F.col("checksum").alias("checksum_after"))
    rows = paths.join(before, "path").join(after, "path", "left")
    return rows.filter(~F.col("checksum_before").eqNullSafe(F.col("checksum_after"))) \
        .select("path", "checksum_before", "checksum_after")


def overwritten_files(plan: DataFrame, store: DataFrame) -> DataFrame:
    """Stored files that a plan's moves would replace with another content's
    bytes, and whether each is the last copy of its own (null when its bytes
    were never read). Files that the plan itself moves away are safe."""
    moves = plan.filter("action = 'move'")
    copies = stored_files(store).groupBy(F.col("checksum").alias("stored_checksum")).agg(
        (F.count(F.lit(1)) == 1).alias("last_copy"))
    return (store.filter("kind = 'file'").select("path", F.col("checksum").alias("stored_checksum"))
            .join(moves.select(F.col("dst").alias("path"), F.col("checksum").alias("incoming_checksum")), "path")
            .filter(~F.col("stored_checksum").eqNullSafe(F.col("incoming_checksum")))
            .join(moves.select(F.col("src").alias("path")), "path", "left_anti")
            .join(copies, "stored_checksum", "left")
            .select("path", "stored_checksum", "incoming_checksum", "last_copy"))


OVERWRITTEN_FILES_SQL = f"""
WITH plan AS ({PLAN_ORGANIZE_SQL}), now AS ({BUILD_STORE_SQL})
SELECT n.path, n.checksum AS stored_checksum, p.checksum AS incoming_checksum,
       CASE WHEN n.checksum IS NOT NULL THEN
         (SELECT count(*) FROM now o WHERE o.kind = 'file' AND o.checksum = n.checksum) = 1 END AS last_copy
FROM now n JOIN plan p ON p.action = 'move' AND p.dst = n.path
WHERE n.kind = 'file' AND n.checksum IS DISTINCT FROM p.checksum
  AND n.path NOT IN (SELECT src FROM plan WHERE action = 'move')"""
