"""Bring the catalog in line with storage.

Files come and go without the catalog's knowledge. Reconciling keeps the contents
that storage still holds and the locations that still lead to them, re-points
canonical paths and corrects link flags. What is taken out is kept with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lumicat.jobs.library import LibraryState
from lumicat.jobs.snapshots import new_snapshot_folder, publish
from lumicat.operators.layout import pick_restore_source
from lumicat.operators.store import catalog_path_states, follow_links, stored_files
from lumicat.session import cut_lineage


def reconcile(state: LibraryState) -> dict[str, DataFrame]:
    """``files``, ``file_paths`` and ``retired`` rows. A content stays while some
    stored file has its bytes, and a location while it is such a file or links to
    one. A content's new canonical path is recorded if it was not before.

    ``retired`` names the table, the row and why: ``lost`` (no stored file has the
    bytes), ``uncatalogued`` (a location of no known content), ``missing``,
    ``dangling``, or ``edited`` (the location leads to other or unread bytes)."""
    sources = cut_lineage(pick_restore_source(state.files, state.file_paths, state.store))
    files = state.files.join(sources, "checksum").select("checksum", "timestamp", F.col("source").alias("canonical_path"))
    states = catalog_path_states(state.files, state.file_paths, state.store, follow_links(state.store))
    held = stored_files(state.store).select(F.col("path").alias("final_path"), F.col("checksum").alias("held"))
    rows = cut_lineage(
        state.file_paths.join(states, "path").join(held, "final_path", "left")
        .join(state.files.select("checksum", F.lit(True).alias("known")), "checksum", "left")
        .join(sources, "checksum", "left")
        .select("checksum", "path", "is_symlink", "state",
                F.when(F.col("known").isNull(), "uncatalogued").when(F.col("source").isNull(), "lost")
                .when(F.col("state").isin("missing", "dangling"), F.col("state"))
                .when(~F.col("held").eqNullSafe(F.col("checksum")), "edited").alias("reason")))
    stay = rows.filter("reason IS NULL").select("checksum", "path", (F.col("state") == "link").alias("is_symlink"))
    added = files.select("checksum", F.col("canonical_path").alias("path"), F.lit(False).alias("is_symlink")).join(
        stay, ["checksum", "path"], "left_anti")
    retired = rows.filter("reason IS NOT NULL").select(
        F.lit("file_paths").alias("table_name"), "checksum", "path", "is_symlink",
        F.lit(None).cast("timestamp_ntz").alias("timestamp"), "reason")
    gone = state.files.join(sources, "checksum", "left_anti").select(
        F.lit("files").alias("table_name"), "checksum", F.col("canonical_path").alias("path"),
        F.lit(None).cast("boolean").alias("is_symlink"), "timestamp", F.lit("lost").alias("reason"))
    return {"files": files, "file_paths": stay.unionByName(added), "retired": retired.unionByName(gone)}


def reconcile_catalog(spark: SparkSession, state: LibraryState, snapshot_root: str) -> dict[str, DataFrame]:
    """Reconcile and publish the new catalog and what was retired as one snapshot."""
    return publish(spark, reconcile(state), new_snapshot_folder(snapshot_root))
