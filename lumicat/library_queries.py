"""Runnable queries over a library folder: each takes ``(spark, folder)``,
reads the folder's Parquet tables and returns a DataFrame.

Queries that write (snapshots, reports, streams) put their outputs in a new
folder below the session's ``spark.checkpoint.dir`` and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lumicat.jobs import importing, indexing, library, reconcile
from lumicat.jobs.library import LayoutSettings
from lumicat.jobs.snapshots import new_snapshot_folder, publish
from lumicat.operators import catalog, insights, layout, objects, store as stores
from lumicat.plans import apply as applying, checks, organize as organizing, revert as reverting
from lumicat.session import cut_lineage, work_folder
from lumicat.sinks import reports
from lumicat.sources.tables import LibraryTables
from lumicat.streaming import jobs as streams

SETTINGS = LayoutSettings()
# The pair of scans and the root they both list, compared by scan_diff.
DIFF_OLD_SCAN, DIFF_NEW_SCAN, DIFF_PREFIX = 1, 2, "/vol/photos/"
# The device whose new photos are imported.
PHONE = "/vol/phone"
# The scans indexed before and after the stop in resume_index_after_stop.
FIRST_RUN_SCANS, SECOND_RUN_SCANS = (1, 2), (3,)


def _t(spark: SparkSession, folder: str) -> LibraryTables:
    return LibraryTables(spark, folder)


def _store(t: LibraryTables) -> DataFrame:
    return stores.build_store(t.store_entries, t.media_objects)


def _state(t: LibraryTables) -> library.LibraryState:
    return library.initial_state(t.catalog_files, t.catalog_paths, t.store_entries, t.media_objects)


def _resolved(t: LibraryTables, store: DataFrame) -> DataFrame:
    return cut_lineage(layout.resolve_destinations(t.catalog_files, store, t.preferred_dirs,
                                       SETTINGS.target_root, SETTINGS.as_of))


def _states(files: DataFrame, file_paths: DataFrame, store: DataFrame) -> DataFrame:
    return cut_lineage(stores.catalog_path_states(files, file_paths, store, stores.follow_links(store)))


# -- listings -------------------------------------------------------------------

def filter_media(spark, folder):
    """Listed rows whose name ends in a supported media extension."""
    return objects.filter_media(_t(spark, folder).media_objects)


def distinct_objects(spark, folder):
    """One media row per scan and resolved path, so overlapping roots and links count once."""
    return objects.distinct_objects(objects.filter_media(_t(spark, folder).media_objects))


def checksum_objects(spark, folder):
    """SHA-256 of every readable listed object."""
    return objects.checksum_objects(_t(spark, folder).media_objects)


def extract_exif_dates(spark, folder):
    """The EXIF DateTimeOriginal and DateTime strings of every readable object."""
    return objects.extract_exif_dates(_t(spark, folder).media_objects)


def parse_exif_datetime(spark, folder):
    """Each distinct EXIF date string with the time it denotes, or null when invalid."""
    from lumicat.functions.dates import parse_exif_datetime as parse
    exif = objects.extract_exif_dates(_t(spark, folder).media_objects)
    strings = exif.select(F.col("exif_original").alias("s")).unionByName(
        exif.select(F.col("exif_datetime").alias("s"))).filter(F.col("s").isNotNull()).distinct()
    return strings.select("s", parse(F.col("s")).alias("t"))


def capture_time(spark, folder):
    """When each readable media row was captured: EXIF time, else modification time."""
    return objects.capture_time(_t(spark, folder).media_objects)


def quarantine_errors(spark, folder):
    """Media rows that could not be read, written as an errors table."""
    errors = objects.quarantine_errors(_t(spark, folder).media_objects)
    return publish(spark, {"errors": errors},
                   new_snapshot_folder(work_folder(spark, "errors")))["errors"]


# -- catalog ----------------------------------------------------------------------

def upsert_files(spark, folder):
    """The files table after merging the indexed listing by checksum (last write wins)."""
    t = _t(spark, folder)
    return catalog.upsert_files(t.catalog_files, objects.index_batch(t.media_objects))


def record_paths(spark, folder):
    """The file_paths table after adding every indexed location not yet recorded."""
    t = _t(spark, folder)
    return catalog.record_paths(t.catalog_paths, objects.index_batch(t.media_objects))


def set_link_status(spark, folder):
    """The file_paths table with link flags taken from what storage holds now."""
    t = _t(spark, folder)
    return catalog.set_link_status(t.catalog_paths, catalog.link_updates_from_store(t.store_entries))


def lookup_files(spark, folder):
    """The files rows of the checksums seen in the listing."""
    t = _t(spark, folder)
    return catalog.lookup_files(t.catalog_files, objects.checksum_objects(t.media_objects))


def lookup_paths(spark, folder):
    """Every recorded location of the checksums seen in the listing."""
    t = _t(spark, folder)
    return catalog.lookup_paths(t.catalog_paths, objects.checksum_objects(t.media_objects))


def physical_copies(spark, folder):
    """Recorded locations not flagged as links."""
    return catalog.physical_copies(_t(spark, folder).catalog_paths)


def catalog_view(spark, folder):
    """Each catalog file with its sorted locations, in checksum order."""
    t = _t(spark, folder)
    return catalog.catalog_view(t.catalog_files, t.catalog_paths)


def duplicate_groups(spark, folder):
    """Checksums recorded at more than one unflagged location."""
    return catalog.duplicate_groups(_t(spark, folder).catalog_paths)


def copy_counts(spark, folder):
    """Per file: recorded copies, physical copies, links and the duplicate mark."""
    t = _t(spark, folder)
    return catalog.copy_counts(t.catalog_files, t.catalog_paths)


def catalog_summary(spark, folder):
    """Files, files with duplicates and links in the catalog."""
    t = _t(spark, folder)
    return catalog.catalog_summary(t.catalog_files, t.catalog_paths)


def is_deduplicated(spark, folder):
    """Whether no physical duplicates remain."""
    return catalog.is_deduplicated(_t(spark, folder).catalog_paths)


def catalog_integrity(spark, folder):
    """Catalog rows that break the catalog's own rules."""
    t = _t(spark, folder)
    return catalog.catalog_integrity(t.catalog_files, t.catalog_paths)


def index_objects(spark, folder):
    """Index every scan into the catalog and publish files, file_paths and errors; returns files."""
    t = _t(spark, folder)
    out = indexing.run_index(spark, t.media_objects, t.catalog_files, t.catalog_paths,
                             work_folder(spark, "index"))
    return out["files"]


def resume_index_after_stop(spark, folder):
    """Index the first scans, stop, then index the rest from that snapshot; returns files."""
    t = _t(spark, folder)
    root = work_folder(spark, "index-resume")
    media = t.media_objects
    first = indexing.run_index(spark, media.filter(F.col("scan_id").isin(*FIRST_RUN_SCANS)),
                               t.catalog_files, t.catalog_paths, root)
    second = indexing.run_index(spark, media.filter(F.col("scan_id").isin(*SECOND_RUN_SCANS)),
                                first["files"], first["file_paths"], root)
    return second["files"]


def capture_month_histogram(spark, folder):
    """Per capture month of the indexed catalog: contents and those with several paths."""
    t = _t(spark, folder)
    files, file_paths, _ = indexing.index_objects(t.media_objects, t.catalog_files, t.catalog_paths)
    return insights.capture_month_histogram(files, file_paths)


# -- store ---------------------------------------------------------------------------

def build_store(spark, folder):
    """What is at each inventoried path, with checksums, published as a store table."""
    return publish(spark, {"store": _store(_t(spark, folder))},
                   new_snapshot_folder(work_folder(spark, "store")))["store"]


def store_from_listing(spark, folder):
    """A store built from the latest listing alone, published as a store table."""
    built = stores.store_from_listing(_t(spark, folder).media_objects)
    return publish(spark, {"store": built},
                   new_snapshot_folder(work_folder(spark, "store-from-listing")))["store"]


def resolve_link_chains(spark, folder):
    """Every stored link followed to a file, an absent path or a loop."""
    return stores.resolve_link_chains(_t(spark, folder).store_entries)


def dangling_links(spark, folder):
    """Stored links that never reach a file."""
    return stores.dangling_links(_t(spark, folder).store_entries)


def path_state(spark, folder):
    """Whether each recorded or canonical path is a file, a working or dangling link, or missing."""
    t = _t(spark, folder)
    return _states(t.catalog_files, t.catalog_paths, _state(t).store)


def stale_catalog_paths(spark, folder):
    """Recorded locations that storage no longer backs."""
    t = _t(spark, folder)
    return stores.stale_catalog_paths(t.catalog_paths, _states(t.catalog_files, t.catalog_paths, _state(t).store))


def lost_contents(spark, folder):
    """Catalog contents of which no stored file remains."""
    t = _t(spark, folder)
    return stores.lost_contents(t.catalog_files, t.catalog_paths, _store(t))


def edited_paths(spark, folder):
    """Recorded locations whose stored bytes changed."""
    t = _t(spark, folder)
    return stores.edited_paths(t.catalog_paths, _store(t))


def storage_statistics(spark, folder):
    """The catalog summary plus stored bytes, each content counted once."""
    t = _t(spark, folder)
    store = _state(t).store
    return stores.storage_statistics(t.catalog_files, t.catalog_paths, store, stores.follow_links(store))


# -- layout --------------------------------------------------------------------------

def dated_path(spark, folder):
    """Each content's dated destination under the target root."""
    return layout.dated_path(_t(spark, folder).catalog_files, SETTINGS.target_root, SETTINGS.as_of)


def destination_conflicts(spark, folder):
    """Dated destinations several contents would share."""
    return layout.destination_conflicts(_t(spark, folder).catalog_files, SETTINGS.target_root,
                                        SETTINGS.as_of)


def preferred_match(spark, folder):
    """Each content's copy in its best-ranked preferred directory."""
    t = _t(spark, folder)
    return layout.preferred_match(t.catalog_files, _store(t), t.preferred_dirs)


def resolve_destinations(spark, folder):
    """Each content's new, unique canonical path."""
    t = _t(spark, folder)
    return _resolved(t, _store(t))


def canonical_uniqueness_check(spark, folder):
    """Canonical paths organizing would give to several contents (none expected)."""
    t = _t(spark, folder)
    return checks.canonical_uniqueness_check(_resolved(t, _store(t)))


def unindexed_preferred_files(spark, folder):
    """Stored files in preferred directories the catalog does not record."""
    t = _t(spark, folder)
    return layout.unindexed_preferred_files(_store(t), t.catalog_paths, t.preferred_dirs)


def pick_survivor(spark, folder):
    """The stored copy each content keeps when organizing."""
    t = _t(spark, folder)
    store = _state(t).store
    return layout.pick_survivor(_resolved(t, store), t.catalog_paths, store)


def pick_restore_source(spark, folder):
    """The stored file each content is restored from when reverting."""
    t = _t(spark, folder)
    return layout.pick_restore_source(t.catalog_files, t.catalog_paths, _store(t))


# -- plans -----------------------------------------------------------------------------

def _organize_inputs(t: LibraryTables):
    state = _state(t)
    resolved = _resolved(t, state.store)
    states = _states(resolved, t.catalog_paths, state.store)
    plan = cut_lineage(organizing.plan_organize(resolved, t.catalog_paths, state.store, states))
    return state, plan


def plan_organize(spark, folder):
    """The organize plan: keep or move each survivor, link the other copies."""
    return _organize_inputs(_t(spark, folder))[1]


def plan_deduplicate(spark, folder):
    """The deduplication plan for duplicate groups only."""
    t = _t(spark, folder)
    store = _state(t).store
    return organizing.plan_deduplicate(t.catalog_files, t.catalog_paths, store,
                                       _states(t.catalog_files, t.catalog_paths, store))


def plan_revert(spark, folder):
    """The plan that makes every recorded path a real file again."""
    t = _t(spark, folder)
    store = _state(t).store
    return reverting.plan_revert(t.catalog_files, t.catalog_paths, store,
                                 _states(t.catalog_files, t.catalog_paths, store))


def plan_recovery(spark, folder):
    """The plan that repairs broken links, then reverts."""
    t = _t(spark, folder)
    store = _state(t).store
    return reverting.plan_recovery(t.catalog_files, t.catalog_paths, store,
                                   _states(t.catalog_files, t.catalog_paths, store))


def apply_plan(spark, folder):
    """The store after applying the organize plan, published as a store table."""
    state, plan = _organize_inputs(_t(spark, folder))
    after = applying.apply_plan(state.store, plan, SETTINGS.link_mtime)
    return publish(spark, {"store": after},
                   new_snapshot_folder(work_folder(spark, "applied")))["store"]


def plan_safety_check(spark, folder):
    """Contents the organize plan would leave without a stored copy (none expected)."""
    state, plan = _organize_inputs(_t(spark, folder))
    after = cut_lineage(applying.apply_plan(state.store, plan, SETTINGS.link_mtime))
    return checks.plan_safety_check(state.store, plan, after)


def plan_idempotence_check(spark, folder):
    """Paths where applying the organize plan twice differs from once (none expected)."""
    state, plan = _organize_inputs(_t(spark, folder))
    return checks.plan_idempotence_check(state.store, plan, SETTINGS.link_mtime)


# -- library jobs --------------------------------------------------------------------------

def organize_library(spark, folder):
    """Organize every content and publish plan, store, file_paths and files; returns files."""
    t = _t(spark, folder)
    state, plan = library.organize(_state(t), t.preferred_dirs, SETTINGS)
    return library.publish_state(spark, state, plan, work_folder(spark, "organize")).files


def deduplicate_library(spark, folder):
    """Deduplicate and publish plan, store and file_paths; returns file_paths."""
    state, plan = library.deduplicate(_state(_t(spark, folder)), SETTINGS)
    return library.publish_state(spark, state, plan, work_folder(spark, "deduplicate")).file_paths


def revert_library(spark, folder):
    """Revert everything and publish plan, store and file_paths; returns file_paths."""
    state, plan = library.revert(_state(_t(spark, folder)), SETTINGS)
    return library.publish_state(spark, state, plan, work_folder(spark, "revert")).file_paths


def recover_library(spark, folder):
    """Repair an interrupted run, revert, and publish; returns file_paths."""
    state, plan = library.recover(_state(_t(spark, folder)), SETTINGS)
    return library.publish_state(spark, state, plan, work_folder(spark, "recover")).file_paths


def round_trip_check(spark, folder):
    """Paths whose bytes organize, deduplicate and revert would not restore (none expected)."""
    t = _t(spark, folder)
    root = work_folder(spark, "round-trip")
    start = _state(t)
    organized = library.publish_state(spark, *library.organize(start, t.preferred_dirs, SETTINGS), root)
    deduped = library.publish_state(spark, *library.deduplicate(organized, SETTINGS), root)
    reverted = library.publish_state(spark, *library.revert(deduped, SETTINGS), root)
    return checks.round_trip_findings(t.catalog_paths, start.store, reverted.store)


def scan_and_organize(spark, folder):
    """Index the listings, organize, and tell where each recorded file's path leads now."""
    t = _t(spark, folder)
    return library.scan_and_organize(spark, t.media_objects, _state(t), t.preferred_dirs,
                                     work_folder(spark, "scan-and-organize"), SETTINGS)


def reconcile_catalog(spark, folder):
    """Bring the catalog in line with storage and publish it; returns file_paths."""
    return reconcile.reconcile_catalog(spark, _state(_t(spark, folder)), work_folder(spark, "reconcile"))["file_paths"]


def import_from_device(spark, folder):
    """Copy what only the phone holds into dated folders; returns what was copied where."""
    t = _t(spark, folder)
    return importing.import_from_device(spark, _state(t), t.media_objects, PHONE, work_folder(spark, "import"),
                                        SETTINGS)["imports"]


# -- reports ---------------------------------------------------------------------------------

def export_paths(spark, folder):
    """Write the CSV report and return it as read back."""
    t = _t(spark, folder)
    out = work_folder(spark, "report-csv")
    reports.export_paths(t.catalog_files, t.catalog_paths, out)
    return reports.read_paths_report(spark, out)


def export_files(spark, folder):
    """Write the JSON Lines report with its summary and return the records as read back."""
    t = _t(spark, folder)
    out = work_folder(spark, "report-json")
    reports.export_files(t.catalog_files, t.catalog_paths, out)
    return reports.read_files_report(spark, out)[0]


def export_text(spark, folder):
    """Write the text report and return each file's block."""
    t = _t(spark, folder)
    reports.export_text(t.catalog_files, t.catalog_paths, work_folder(spark, "report-text"))
    return reports.text_blocks(t.catalog_files, t.catalog_paths)


def generate_report(spark, folder):
    """Write the default (text) report and return its lines."""
    t = _t(spark, folder)
    out = work_folder(spark, "report")
    reports.generate_report(t.catalog_files, t.catalog_paths, "table", out)
    return spark.read.text(out)


# -- insights ---------------------------------------------------------------------------------

def reclaimable_bytes_by_root(spark, folder):
    """Per scanned root: stored files and the redundant files and bytes among them."""
    t = _t(spark, folder)
    return insights.reclaimable_bytes_by_root(_store(t), t.scans)


def duplicates_across_roots(spark, folder):
    """Per pair of scanned roots: contents stored under both."""
    t = _t(spark, folder)
    return insights.duplicates_across_roots(_store(t), t.scans)


def extension_breakdown(spark, folder):
    """Per file extension: listed paths, media or not, and their size."""
    return insights.extension_breakdown(_t(spark, folder).media_objects)


def largest_duplicate_groups(spark, folder):
    """The 20 stored contents wasting the most bytes on extra copies."""
    return insights.largest_duplicate_groups(_store(_t(spark, folder)))


def most_copied_contents(spark, folder):
    """The 10 contents listed at the most places."""
    return insights.most_copied_contents(_t(spark, folder).media_objects)


def scan_diff(spark, folder):
    """Paths under the shared root added, removed, changed or unchanged between two scans."""
    return insights.scan_diff(_t(spark, folder).media_objects, DIFF_OLD_SCAN, DIFF_NEW_SCAN,
                              DIFF_PREFIX)


def exif_mtime_disagreement(spark, folder):
    """Media whose EXIF time and modification time are over a year apart."""
    return insights.exif_mtime_disagreement(_t(spark, folder).media_objects)


def invalid_exif_dates(spark, folder):
    """EXIF date values present but unparseable, with where they occur."""
    return insights.invalid_exif_dates(_t(spark, folder).media_objects)


def unicode_path_collisions(spark, folder):
    """Paths equal after NFC normalization but different as bytes."""
    t = _t(spark, folder)
    return insights.unicode_path_collisions(t.media_objects, t.store_entries)


def case_path_collisions(spark, folder):
    """Stored paths that differ only by letter case."""
    return insights.case_path_collisions(_t(spark, folder).store_entries)


def scan_statistics(spark, folder):
    """Per scanned root: rows, paths, media paths, unreadable paths and bytes read."""
    t = _t(spark, folder)
    return insights.scan_statistics(t.scans, t.media_objects)


def storage_growth_by_month(spark, folder):
    """Per month: new distinct stored contents and their bytes."""
    return insights.storage_growth_by_month(_store(_t(spark, folder)))


def stale_link_flags(spark, folder):
    """Recorded locations whose link flag disagrees with what storage holds."""
    t = _t(spark, folder)
    return stores.stale_link_flags(t.catalog_paths, stores.dedupe_store_entries(t.store_entries))


def duplicate_bytes_by_extension(spark, folder):
    """Per extension: stored files and the redundant files and bytes among them."""
    return insights.duplicate_bytes_by_extension(_store(_t(spark, folder)))


def orphan_store_files(spark, folder):
    """Stored files under scanned roots whose bytes no catalog content has."""
    t = _t(spark, folder)
    return insights.orphan_store_files(_store(t), t.catalog_files, t.scans)


def capture_gaps(spark, folder):
    """Per stored content, months between its capture time and its oldest stored copy."""
    t = _t(spark, folder)
    return insights.capture_gaps(t.catalog_files, _store(t))


def silent_changes(spark, folder):
    """Files whose bytes changed although their modification time did not."""
    return insights.silent_changes(_t(spark, folder).media_objects)


def single_root_contents(spark, folder):
    """Contents stored under only one scanned root."""
    t = _t(spark, folder)
    return insights.single_root_contents(_store(t), t.scans)


def overwritten_files(spark, folder):
    """Stored files that organizing would overwrite with another content's bytes."""
    state, plan = _organize_inputs(_t(spark, folder))
    return checks.overwritten_files(plan, state.store)


def plan_summary(spark, folder):
    """Per action and reason of the organize plan: rows, bytes written and bytes freed."""
    state, plan = _organize_inputs(_t(spark, folder))
    return insights.plan_summary(plan, state.store)


def approx_distinct_contents(spark, folder):
    """Per scan, an estimate of its distinct media contents."""
    return insights.approx_distinct_contents(_t(spark, folder).media_objects)


def approx_size_quantiles(spark, folder):
    """Per media extension: rows and approximate size percentiles."""
    return insights.approx_size_quantiles(_t(spark, folder).media_objects)


# -- streams -------------------------------------------------------------------------------------

def _state_partitions(spark) -> int:
    return spark.sparkContext.defaultParallelism * 2


def _listings(spark, folder):
    # The pattern matches the table whether it is one file or a folder of parts.
    return streams.read_listings(spark, f"{folder}/media_objects.parquet*")


def stream_index_objects(spark, folder):
    """Index the listing read as a stream, publishing the catalog per micro-batch; returns files."""
    t = _t(spark, folder)
    out = streams.stream_index_objects(spark, _listings(spark, folder), t.catalog_files,
                                       t.catalog_paths, work_folder(spark, "stream-index"))
    return out["files"]


def stream_duplicate_alerts(spark, folder):
    """Alert as contents reach a second place, reading the listing as a stream."""
    return streams.stream_duplicate_alerts(spark, _listings(spark, folder),
                                           work_folder(spark, "stream-alerts"),
                                           _state_partitions(spark))


def stream_scan_progress(spark, folder):
    """Per-root progress of the listing read as a stream."""
    return streams.stream_scan_progress(spark, _listings(spark, folder),
                                        work_folder(spark, "stream-progress"),
                                        _state_partitions(spark))


def stream_window_counts(spark, folder):
    """Hourly counts of listed objects with a watermark, read as a stream."""
    return streams.stream_window_counts(spark, _listings(spark, folder),
                                        work_folder(spark, "stream-windows"),
                                        state_partitions=_state_partitions(spark))
