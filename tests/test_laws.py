"""Plan laws on the sf0.01 library: unique destinations, no lost copies,
idempotent application, a lossless round trip, and recovery ending where
a plain revert ends."""

import pytest

from lumicat import library_queries as q
from lumicat.jobs import library
from lumicat.sources.tables import LibraryTables
from tests.conftest import data_folder


@pytest.mark.parametrize("check", ["canonical_uniqueness_check", "plan_safety_check",
                                   "plan_idempotence_check", "round_trip_check"])
def test_checks_find_nothing(spark, check):
    assert getattr(q, check)(spark, data_folder("sf0.01")).count() == 0


def test_recovery_ends_like_revert(spark):
    t = LibraryTables(spark, data_folder("sf0.01"))
    start = library.initial_state(t.catalog_files, t.catalog_paths, t.store_entries, t.media_objects)
    reverted, _ = library.revert(start)
    recovered, plan = library.recover(start)
    assert plan.filter("action = 'relink'").count() > 0
    for a, b in ((reverted.file_paths, recovered.file_paths), (reverted.store, recovered.store)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    second, plan2 = library.revert(reverted)
    assert {r.action for r in plan2.select("action").distinct().collect()} <= {"keep", "skip"}


def test_organize_twice_plans_nothing_new(spark):
    t = LibraryTables(spark, data_folder("sf0.01"))
    start = library.initial_state(t.catalog_files, t.catalog_paths, t.store_entries, t.media_objects)
    organized, _ = library.organize(start, t.preferred_dirs)
    _, again = library.organize(organized, t.preferred_dirs)
    assert again.filter("action IN ('move', 'link', 'relink')").count() == 0
    deduped, _ = library.deduplicate(start)
    _, again = library.deduplicate(deduped)
    assert again.filter("action IN ('move', 'link', 'relink')").count() == 0
