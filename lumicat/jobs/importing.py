"""Copy what a device has and the library lacks.

A photo or video is new when no file outside the device has its bytes. It is
copied to a dated folder under a name that is free; the device and everything
already stored stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from lumicat.functions.media import is_media
from lumicat.jobs.library import LayoutSettings, LibraryState
from lumicat.jobs.snapshots import new_snapshot_folder, publish
from lumicat.operators.layout import dated_path_expr, free_destinations
from lumicat.operators.objects import annotate_objects
from lumicat.operators.store import STORE_COLUMNS, stored_files
from lumicat.session import cut_lineage


def stored_capture_times(objects: DataFrame) -> DataFrame:
    """``(path, timestamp)``: the capture time found in the listing that tells a
    stored file's checksum, the last one that could be read."""
    dated = annotate_objects(objects).select("resolved_path", "scan_id", "listed_at", "captured_at")
    return dated.groupBy(F.col("resolved_path").alias("path")).agg(
        F.max(F.struct("scan_id", "listed_at", "captured_at")).alias("last")).select(
        "path", F.col("last.captured_at").alias("timestamp"))


def plan_import(store: DataFrame, objects: DataFrame, device: str, target: str, as_of: dt.date) -> DataFrame:
    """``(checksum, src, timestamp, dst)`` of every photo and video that only the
    folder ``device`` holds."""
    folder = F.lit(device.rstrip("/") + "/")
    on_device = F.startswith("path", folder)
    files = stored_files(store).select("checksum", "path")
    new = files.filter(on_device & is_media(F.col("path"))).groupBy("checksum").agg(F.min("path").alias("src")).join(
        files.filter(~on_device).select("checksum"), "checksum", "left_anti")
    dated = cut_lineage(new.join(stored_capture_times(objects.filter(F.startswith("resolved_path", folder))).withColumnRenamed("path", "src"), "src", "left").withColumn(
        "wanted", dated_path_expr(F.col("timestamp"), F.col("src"), target, as_of)))
    return dated.join(free_destinations(dated.select("checksum", "wanted"), store), "checksum").select(
        "checksum", "src", "timestamp", "dst")


def import_new(state: LibraryState, imports: DataFrame) -> LibraryState:
    """The library with the planned copies made and recorded. Contents that the
    catalog already knows get their new canonical path and timestamp."""
    copies = imports.join(state.store.withColumnsRenamed({"path": "src", "checksum": "copied"}), "src")
    stored = state.store.unionByName(copies.select(
        F.col("dst").alias("path"), "kind", "link_target", F.col("copied").alias("checksum"), "size_bytes", "mtime"))
    files = imports.select("checksum", "timestamp", F.col("dst").alias("canonical_path"))
    places = imports.select("checksum", F.explode(F.array("src", "dst")).alias("path"), F.lit(False).alias("is_symlink"))
    return LibraryState(
        state.files.join(files, "checksum", "left_anti").unionByName(files),
        state.file_paths.join(places, ["checksum", "path"], "left_anti").unionByName(places),
        stored.select(*STORE_COLUMNS))


def damaged_copies(imports: DataFrame, store: DataFrame) -> DataFrame:
    """Imports whose destination does not hold their bytes; none are expected."""
    return imports.join(stored_files(store).select("checksum", F.col("path").alias("dst")), ["checksum", "dst"], "left_anti")


def import_from_device(spark: SparkSession, state: LibraryState, objects: DataFrame, device: str,
                       snapshot_root: str, settings: LayoutSettings = LayoutSettings()) -> dict[str, DataFrame]:
    """Import, check every copy, and publish ``imports`` with the new library."""
    imports = cut_lineage(plan_import(state.store, objects, device, settings.target_root, settings.as_of))
    after = import_new(state, imports)
    store = cut_lineage(after.store)
    if not damaged_copies(imports, store).isEmpty():
        raise RuntimeError("a copy differs from its source; nothing was published")
    return publish(spark, {"imports": imports, "store": store, "files": after.files, "file_paths": after.file_paths},
                   new_snapshot_folder(snapshot_root))
