"""Physical plans: object bytes are consumed in the scan stage and never
cross a shuffle, and scans read only the columns they need."""

import datetime as dt

import pytest

from lumicat import schemas
from lumicat.operators import insights, objects, store
from lumicat.operators.layout import resolve_destinations
from lumicat.operators.store import follow_links
from lumicat.plans.apply import apply_plan
from lumicat.sources.tables import LibraryTables
from tests.conftest import data_folder


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.initialPlan())
            continue
        yield node
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))


def _output(node):
    out = node.output()
    return {out.apply(i).name() for i in range(out.size())}


CASES = {
    "index_batch": lambda t: objects.index_batch(t.media_objects),
    "store_from_listing": lambda t: store.store_from_listing(t.media_objects),
    "exif_mtime_disagreement": lambda t: insights.exif_mtime_disagreement(t.media_objects),
    "scan_diff": lambda t: insights.scan_diff(t.media_objects, 1, 2, "/vol/photos/"),
    "silent_changes": lambda t: insights.silent_changes(t.media_objects),
    "build_store": lambda t: store.build_store(t.store_entries, t.media_objects),
    "most_copied_contents": lambda t: insights.most_copied_contents(t.media_objects),
    "scan_statistics": lambda t: insights.scan_statistics(t.scans, t.media_objects),
    "approx_size_quantiles": lambda t: insights.approx_size_quantiles(t.media_objects),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_bytes_never_shuffled(spark, name):
    t = LibraryTables(spark, data_folder("sf0.01"))
    plan = CASES[name](t)._jdf.queryExecution().executedPlan()
    exchanges = [n for n in _nodes(plan) if "Exchange" in n.nodeName()]
    assert exchanges, "expected at least one shuffle"
    for ex in exchanges:
        assert "content" not in _output(ex), f"{name}: {ex.simpleString(100)}"


def test_catalog_scans_are_pruned(spark):
    t = LibraryTables(spark, data_folder("sf0.01"))
    from lumicat.operators.catalog import duplicate_groups
    plan = duplicate_groups(t.catalog_paths)._jdf.queryExecution().executedPlan()
    scans = [n for n in _nodes(plan) if n.nodeName().startswith("Scan")]
    assert scans and all(_output(s) == {"checksum", "is_symlink"} for s in scans)


def _leaves(df):
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def test_plans_stay_small(spark):
    """A step that reads an earlier one several times reads it from storage.
    Otherwise each step multiplies the plan, which fills the driver's memory."""
    now = dt.datetime(2024, 5, 1)
    files = spark.createDataFrame([(c * 64, now, f"/{c}/IMG.jpg") for c in "abc"], schemas.FILES)
    state = spark.createDataFrame([(f"/{c}/IMG.jpg", "file", None, c * 64, 1, now) for c in "abc"], schemas.STORE)
    dirs = spark.createDataFrame([(1, "/nowhere")], "rank int, dir string")
    assert _leaves(resolve_destinations(files, state, dirs, "/out", now.date())) <= 8
    moves = spark.createDataFrame([("a" * 64, 0, "move", "/a/IMG.jpg", "/out/IMG.jpg", None)], schemas.PLAN)
    assert _leaves(apply_plan(state, moves, now, link_source=True)) <= 8


def test_short_loops_need_few_rounds(spark):
    """However many links never end, the rounds depend on how long chains are."""
    rows = [(f"/{a}{i}", "link", f"/{b}{i}") for i in range(300) for a, b in ("xy", "yx")]
    chains = follow_links(spark.createDataFrame(rows, "path string, kind string, link_target string"))
    assert _leaves(chains) <= 12
    assert {(r.status, r.hops) for r in chains.collect()} == {("loop", 2)}
