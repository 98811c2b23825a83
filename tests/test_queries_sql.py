"""Each query against an independent DuckDB statement of its result, over
the sf0.01 tables and the small table set with nulls and repeated rows."""

import pytest

from lumicat import library_queries as q
from lumicat.jobs import library
from lumicat.operators import catalog, insights, layout, objects, store
from lumicat.plans import checks, organize, revert
from tests.conftest import data_folder, duck_for, duck_rows, spark_rows

CHECKED = {
    "record_paths": (q.record_paths, catalog.RECORD_PATHS_SQL),
    "set_link_status": (q.set_link_status, catalog.SET_LINK_STATUS_SQL),
    "lookup_files": (q.lookup_files, catalog.LOOKUP_FILES_SQL),
    "lookup_paths": (q.lookup_paths, catalog.LOOKUP_PATHS_SQL),
    "physical_copies": (q.physical_copies, catalog.PHYSICAL_COPIES_SQL),
    "catalog_view": (q.catalog_view, catalog.CATALOG_VIEW_SQL),
    "duplicate_groups": (q.duplicate_groups, catalog.DUPLICATE_GROUPS_SQL),
    "copy_counts": (q.copy_counts, catalog.COPY_COUNTS_SQL),
    "catalog_summary": (q.catalog_summary, catalog.CATALOG_SUMMARY_SQL),
    "is_deduplicated": (q.is_deduplicated, catalog.IS_DEDUPLICATED_SQL),
    "catalog_integrity": (q.catalog_integrity, catalog.CATALOG_INTEGRITY_SQL),
    "build_store": (q.build_store, store.BUILD_STORE_SQL),
    "resolve_link_chains": (q.resolve_link_chains, store.RESOLVE_LINK_CHAINS_SQL),
    "dangling_links": (q.dangling_links, store.DANGLING_LINKS_SQL),
    "path_state": (q.path_state, store.PATH_STATE_SQL),
    "stale_catalog_paths": (q.stale_catalog_paths, store.STALE_CATALOG_PATHS_SQL),
    "lost_contents": (q.lost_contents, store.LOST_CONTENTS_SQL),
    "edited_paths": (q.edited_paths, store.EDITED_PATHS_SQL),
    "storage_statistics": (q.storage_statistics, store.STORAGE_STATISTICS_SQL),
    "reclaimable_bytes_by_root": (q.reclaimable_bytes_by_root, insights.RECLAIMABLE_BYTES_BY_ROOT_SQL),
    "duplicates_across_roots": (q.duplicates_across_roots, insights.DUPLICATES_ACROSS_ROOTS_SQL),
    "extension_breakdown": (q.extension_breakdown, insights.EXTENSION_BREAKDOWN_SQL),
    "largest_duplicate_groups": (q.largest_duplicate_groups, insights.LARGEST_DUPLICATE_GROUPS_SQL),
    "most_copied_contents": (q.most_copied_contents, insights.MOST_COPIED_CONTENTS_SQL),
    "scan_diff": (q.scan_diff, insights.SCAN_DIFF_SQL),
    "case_path_collisions": (q.case_path_collisions, insights.CASE_PATH_COLLISIONS_SQL),
    "unicode_path_collisions": (q.unicode_path_collisions, insights.UNICODE_PATH_COLLISIONS_SQL),
    "scan_statistics": (q.scan_statistics, insights.SCAN_STATISTICS_SQL),
    "storage_growth_by_month": (q.storage_growth_by_month, insights.STORAGE_GROWTH_BY_MONTH_SQL),
    "dated_path": (q.dated_path, layout.DATED_PATH_SQL),
    "destination_conflicts": (q.destination_conflicts, layout.DESTINATION_CONFLICTS_SQL),
    "preferred_match": (q.preferred_match, layout.PREFERRED_MATCH_SQL),
    "resolve_destinations": (q.resolve_destinations, layout.RESOLVE_DESTINATIONS_SQL),
    "canonical_uniqueness_check": (q.canonical_uniqueness_check, layout.CANONICAL_UNIQUENESS_CHECK_SQL),
    "pick_survivor": (q.pick_survivor, layout.PICK_SURVIVOR_SQL),
    "pick_restore_source": (q.pick_restore_source, layout.PICK_RESTORE_SOURCE_SQL),
    "unindexed_preferred_files": (q.unindexed_preferred_files, layout.UNINDEXED_PREFERRED_FILES_SQL),
    "plan_organize": (q.plan_organize, organize.PLAN_ORGANIZE_SQL),
    "plan_deduplicate": (q.plan_deduplicate, organize.PLAN_DEDUPLICATE_SQL),
    "plan_revert": (q.plan_revert, revert.PLAN_REVERT_SQL),
    "plan_recovery": (q.plan_recovery, revert.PLAN_RECOVERY_SQL),
    "duplicate_bytes_by_extension": (q.duplicate_bytes_by_extension,
                                     insights.DUPLICATE_BYTES_BY_EXTENSION_SQL),
    "orphan_store_files": (q.orphan_store_files, insights.ORPHAN_STORE_FILES_SQL),
    "filter_media": (q.filter_media, objects.FILTER_MEDIA_SQL),
    "checksum_objects": (q.checksum_objects, objects.CHECKSUM_OBJECTS_SQL),
    "distinct_objects": (q.distinct_objects, objects.DISTINCT_OBJECTS_SQL),
    "quarantine_errors": (q.quarantine_errors, objects.QUARANTINE_ERRORS_SQL),
    "organize_library": (q.organize_library, library.ORGANIZE_LIBRARY_SQL),
    "deduplicate_library": (q.deduplicate_library, library.DEDUPLICATE_LIBRARY_SQL),
    "revert_library": (q.revert_library, library.REVERT_LIBRARY_SQL),
    "recover_library": (q.recover_library, library.RECOVER_LIBRARY_SQL),
    "stale_link_flags": (q.stale_link_flags, store.STALE_LINK_FLAGS_SQL),
    "capture_gaps": (q.capture_gaps, insights.CAPTURE_GAPS_SQL),
    "silent_changes": (q.silent_changes, insights.SILENT_CHANGES_SQL),
    "single_root_contents": (q.single_root_contents, insights.SINGLE_ROOT_CONTENTS_SQL),
    "overwritten_files": (q.overwritten_files, checks.OVERWRITTEN_FILES_SQL),
}

# store_from_listing leaves ties among repeated rows open, which the table
# set with repeated rows exercises; it is compared on sf0.01 only.
CHECKED_SF = {"store_from_listing": (q.store_from_listing, store.STORE_FROM_LISTING_SQL)}


def _check(spark, scale, name, pair):
    folder = data_folder(scale)
    run, sql = pair
    got = spark_rows(run(spark, folder))
    want = duck_rows(duck_for(folder), sql)
    missing = [r for r in want if r not in got][:2]
    extra = [r for r in got if r not in want][:2]
    assert got == want, f"{name}: missing={missing} extra={extra}"


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_sf001(spark, name):
    _check(spark, "sf0.01", name, CHECKED[name])


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_odd(spark, name):
    _check(spark, "odd", name, CHECKED[name])


@pytest.mark.parametrize("name", sorted(CHECKED_SF))
def test_sf001_only(spark, name):
    _check(spark, "sf0.01", name, CHECKED_SF[name])
