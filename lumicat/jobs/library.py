"""Reorganize a library: organize, deduplicate, revert and recover.

Each step takes a ``LibraryState`` (catalog tables plus the store) and
returns the state after applying its plan, with the plan itself. Steps
chain, so a later step reads exactly what the previous one wrote; ``publish``
writes a state and its plan as one snapshot.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from lumicat.jobs.indexing import index_objects
from lumicat.jobs.snapshots import new_snapshot_folder, publish
from lumicat.operators.catalog import set_link_status
from lumicat.operators.layout import resolve_destinations
from lumicat.operators.store import build_store, catalog_path_states, follow_links, path_state, stored_files
from lumicat.plans.apply import apply_plan, flags_after, set_aside
from lumicat.plans.organize import plan_deduplicate, plan_organize
from lumicat.plans.revert import plan_recovery, plan_revert
from lumicat.session import cut_lineage


@dataclass(frozen=True)
class LayoutSettings:
    """Where organized content goes and how new links are stamped."""
    target_root: str = "/vol/library"
    as_of: dt.date = dt.date(2026, 1, 10)
    link_mtime: dt.datetime = dt.datetime(2026, 1, 10)


@dataclass
class LibraryState:
    files: DataFrame
    file_paths: DataFrame
    store: DataFrame


def initial_state(catalog_files: DataFrame, catalog_paths: DataFrame,
                  store_entries: DataFrame, media_objects: DataFrame) -> LibraryState:
    """The catalog as recorded and the store as inventoried, with each stored
    file's checksum; the store is materialized once and reused by every
    step."""
    store = cut_lineage(build_store(store_entries, media_objects))
    return LibraryState(catalog_files, catalog_paths, store)


def _states(files: DataFrame, file_paths: DataFrame, store: DataFrame) -> DataFrame:
    return cut_lineage(catalog_path_states(files, file_paths, store, follow_links(store)))


def _applied(state: LibraryState, files: DataFrame, plan: DataFrame, settings: LayoutSettings,
             make_room: bool = False, link_source: bool = False) -> tuple[LibraryState, DataFrame]:
    plan = cut_lineage(plan)
    before = cut_lineage(set_aside(state.store, plan)) if make_room else state.store
    store = cut_lineage(apply_plan(before, plan, settings.link_mtime, link_source))
    paths = flags_after(state.file_paths, plan)
    if link_source:
        left = plan.filter("action = 'move'").select(F.col("src").alias("path")).distinct()
        paths = set_link_status(paths, store.join(left, "path", "left_semi").select(
            "path", (F.col("kind") == "link").alias("is_symlink")))
    return LibraryState(files, cut_lineage(paths), store), plan


def organize(state: LibraryState, preferred_dirs: DataFrame, settings: LayoutSettings = LayoutSettings(),
             link_source: bool = False) -> tuple[LibraryState, DataFrame]:
    """Give every content its canonical path, move its survivor there and
    link its other copies to it. With ``link_source`` a moved file also leaves a
    link at its old place, and files in the way of a move get a free name."""
    resolved = cut_lineage(resolve_destinations(
        state.files, state.store, preferred_dirs, settings.target_root, settings.as_of))
    states = _states(resolved, state.file_paths, state.store)
    plan = plan_organize(resolved, state.file_paths, state.store, states)
    return _applied(state, resolved, plan, settings, make_room=link_source, link_source=link_source)


def deduplicate(state: LibraryState,
                settings: LayoutSettings = LayoutSettings()) -> tuple[LibraryState, DataFrame]:
    """Replace redundant physical copies of duplicate groups with links to
    their current canonical copy. Other files in the way of a move get a free
    name, so that no content is lost."""
    states = _states(state.files, state.file_paths, state.store)
    plan = plan_deduplicate(state.files, state.file_paths, state.store, states)
    return _applied(state, state.files, plan, settings, make_room=True)


def scan_and_organize(spark: SparkSession, objects: DataFrame, state: LibraryState, preferred_dirs: DataFrame,
                      snapshot_root: str, settings: LayoutSettings = LayoutSettings()) -> DataFrame:
    """From scan listings to a tidy library: index ``objects`` into the catalog,
    organize, and leave a link at every moved file's old place. Publishes plan,
    store, catalog and errors as one snapshot.

    Returns where each recorded path that was a stored file of known bytes leads
    afterwards: ``path``, its ``checksum`` before, and ``final_path``, null when it
    leads to no file."""
    files, file_paths, errors = index_objects(objects, state.files, state.file_paths)
    indexed = LibraryState(cut_lineage(files), cut_lineage(file_paths), state.store)
    after, plan = organize(indexed, preferred_dirs, settings, link_source=True)
    out = publish(spark, {"plan": plan, "store": after.store, "files": after.files, "file_paths": after.file_paths,
                          "errors": errors}, new_snapshot_folder(snapshot_root))
    before = stored_files(state.store).select("path", "checksum").join(indexed.file_paths, "path", "left_semi")
    return before.join(path_state(before, out["store"], follow_links(out["store"])), "path").select(
        "path", "checksum", "final_path")


def revert(state: LibraryState,
           settings: LayoutSettings = LayoutSettings()) -> tuple[LibraryState, DataFrame]:
    """Make every recorded path a real file again."""
    states = _states(state.files, state.file_paths, state.store)
    plan = plan_revert(state.files, state.file_paths, state.store, states)
    return _applied(state, state.files, plan, settings)


def recover(state: LibraryState,
            settings: LayoutSettings = LayoutSettings()) -> tuple[LibraryState, DataFrame]:
    """Repair broken links left by an interrupted run, then revert."""
    states = _states(state.files, state.file_paths, state.store)
    plan = plan_recovery(state.files, state.file_paths, state.store, states)
    return _applied(state, state.files, plan, settings)


def publish_state(spark: SparkSession, state: LibraryState, plan: DataFrame,
                  snapshot_root: str) -> LibraryState:
    """Write plan, store, file_paths and files as one snapshot, published only
    once all four are complete; returns the state read back."""
    out = publish(spark, {"plan": plan, "store": state.store, "file_paths": state.file_paths,
                          "files": state.files}, new_snapshot_folder(snapshot_root))
    return LibraryState(out["files"], out["file_paths"], out["store"])


def _flags_sql(plan_sql: str) -> str:
    return f"""
WITH plan AS ({plan_sql}),
upd AS (SELECT checksum, dst,
               arg_max(CASE WHEN action IN ('link', 'relink') THEN true ELSE false END, seq) AS flag
        FROM plan WHERE action IN ('link', 'relink', 'keep', 'move', 'copy') GROUP BY checksum, dst)
SELECT p.checksum, p.path, coalesce(u.flag, p.is_symlink) AS is_symlink
FROM catalog_paths p LEFT JOIN upd u ON u.checksum = p.checksum AND u.dst = p.path"""


def _library_sql():
    from lumicat.operators.layout import RESOLVE_DESTINATIONS_SQL
    from lumicat.plans.organize import PLAN_DEDUPLICATE_SQL
    from lumicat.plans.revert import PLAN_RECOVERY_SQL, PLAN_REVERT_SQL
    return (RESOLVE_DESTINATIONS_SQL, _flags_sql(PLAN_DEDUPLICATE_SQL),
            _flags_sql(PLAN_REVERT_SQL), _flags_sql(PLAN_RECOVERY_SQL))


# DuckDB statements of the jobs' returned tables: organizing returns the
# resolved files; the others return file_paths with the plan's flags.
(ORGANIZE_LIBRARY_SQL, DEDUPLICATE_LIBRARY_SQL,
 REVERT_LIBRARY_SQL, RECOVER_LIBRARY_SQL) = _library_sql()
