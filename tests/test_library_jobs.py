"""Jobs over a small library written out by hand: what storage holds, what the
catalog believes, and what must come of it."""

import datetime as dt
import hashlib

import pytest

from lumicat import schemas
from lumicat.jobs.importing import free_destinations, import_from_device, plan_import
from lumicat.jobs.library import LayoutSettings, LibraryState, deduplicate, scan_and_organize
from lumicat.jobs.reconcile import reconcile
from lumicat.operators.store import stored_files
from tests.conftest import assert_same

DAY = dt.datetime(2024, 5, 6, 7, 8)
SETTINGS = LayoutSettings("/lib", dt.date(2026, 1, 10), dt.datetime(2026, 1, 10))


def library(spark, files, paths, store):
    """``files``: checksum, canonical path. ``paths``: checksum, path, flag.
    ``store``: path, then a checksum, ``?`` for unread bytes, or ``-> target``."""
    rows = []
    for path, held in store:
        link = held[3:] if held.startswith("-> ") else None
        rows.append((path, "link" if link else "file", link, None if link or held == "?" else held, 1, DAY))
    return LibraryState(spark.createDataFrame([(c, DAY, p) for c, p in files], schemas.FILES),
                        spark.createDataFrame(paths, schemas.FILE_PATHS), spark.createDataFrame(rows, schemas.STORE))


def held(store):
    return {r.path: f"-> {r.link_target}" if r.kind == "link" else r.checksum or "?" for r in store.collect()}


def test_reconcile_keeps_what_storage_backs(spark):
    state = library(
        spark, [("aa", "/old/a.jpg"), ("bb", "/b.jpg"), ("cc", "/c.jpg"), ("dd", "/d.jpg")],
        [("aa", "/a.jpg", True), ("aa", "/a-link.jpg", False), ("aa", "/gone.jpg", False), ("bb", "/b.jpg", False),
         ("cc", "/c.jpg", False), ("cc", "/loop", True), ("ee", "/e.jpg", False), ("bb", "/unread.jpg", False)],
        [("/a.jpg", "aa"), ("/a-link.jpg", "-> /a.jpg"), ("/b.jpg", "xx"), ("/b2.jpg", "bb"), ("/unread.jpg", "?"),
         ("/loop", "-> /loop"), ("/e.jpg", "ee")])
    out = reconcile(state)
    assert_same(out["files"], [("aa", DAY, "/a.jpg"), ("bb", DAY, "/b2.jpg")])
    assert_same(out["file_paths"], [("aa", "/a.jpg", False), ("aa", "/a-link.jpg", True), ("bb", "/b2.jpg", False)])
    assert_same(out["retired"].select("table_name", "checksum", "path", "reason"), [
        ("file_paths", "aa", "/gone.jpg", "missing"), ("file_paths", "bb", "/b.jpg", "edited"),
        ("file_paths", "bb", "/unread.jpg", "edited"), ("file_paths", "cc", "/c.jpg", "lost"),
        ("file_paths", "cc", "/loop", "lost"), ("file_paths", "ee", "/e.jpg", "uncatalogued"),
        ("files", "cc", "/c.jpg", "lost"), ("files", "dd", "/d.jpg", "lost")])


def objects(spark, found):
    """Listed objects (path, bytes); made-up bytes without dates inside."""
    return spark.createDataFrame([(1, 0, p, p, len(data), DAY, DAY, bytearray(data)) for p, data in found],
                                 schemas.MEDIA_OBJECTS)


def test_import_copies_only_what_is_new_to_free_names(spark, tmp_path):
    one, two, three = "1" * 64, "2" * 64, "3" * 64
    state = library(spark, [(one, "/phone/x/a.jpg")], [(one, "/phone/x/a.jpg", False)], [
        ("/phone/y/a.jpg", one), ("/phone/x/a.jpg", one), ("/phone/z/a.jpg", two), ("/phone/b.jpg", three),
        ("/phone/notes.txt", "44"), ("/phone/c.jpg", "55"), ("/pc/c.jpg", "55"), ("/phone/u.jpg", "?"),
        ("/phones/d.jpg", "66"), ("/lib/2024/05/b.jpg", "-> /nowhere"), ("/phone/l.jpg", "-> /phone/b.jpg")])
    listed = objects(spark, [("/phone/x/a.jpg", b"1"), ("/phone/z/a.jpg", b"2"), ("/phone/b.jpg", b"3")])
    out = import_from_device(spark, state, listed, "/phone/", str(tmp_path / "out"), SETTINGS)
    want = [(one, "/phone/x/a.jpg", DAY, "/lib/2024/05/a.jpg"),
            (two, "/phone/z/a.jpg", DAY, "/lib/2024/05/a-222222222222.jpg"),
            (three, "/phone/b.jpg", DAY, "/lib/2024/05/b-333333333333.jpg")]
    assert_same(out["imports"], want)
    before, after = held(state.store), held(out["store"])
    assert after == before | {dst: checksum for checksum, _, _, dst in want}
    assert_same(out["files"], [(checksum, at, dst) for checksum, _, at, dst in want])
    assert_same(out["file_paths"], [(c, p, False) for c, src, _, dst in want for p in (src, dst)])
    assert plan_import(out["store"], listed, "/phone", "/lib", SETTINGS.as_of).count() == 0


def test_tags_widen_until_a_name_is_free(spark):
    same = "a" * 12
    wanted = spark.createDataFrame([(same + "b" * 52, "/x.jpg"), (same + "c" * 52, "/x.jpg"), ("d" * 64, "/x.jpg")],
                                   "checksum string, wanted string")
    taken = spark.createDataFrame([("/x.jpg",), ("/x-dddddddddddd.jpg",)], "path string")
    got = {r.checksum[-1]: r.dst for r in free_destinations(wanted, taken).collect()}
    assert got == {"b": f"/x-{same}bbbb.jpg", "c": f"/x-{same}cccc.jpg", "d": "/x-dddddddddddddddd.jpg"}


def test_deduplicating_keeps_a_file_that_stands_in_the_way(spark):
    state = library(spark, [("aa", "/a.jpg")], [("aa", "/1.jpg", False), ("aa", "/2.jpg", False)],
                    [("/1.jpg", "aa"), ("/2.jpg", "aa"), ("/a.jpg", "zz"), ("/to-z.jpg", "-> /a.jpg")])
    after, _ = deduplicate(state, SETTINGS)
    now = held(after.store)
    (aside,) = [p for p, what in now.items() if what == "zz"]
    assert aside.startswith("/a-") and now["/to-z.jpg"] == f"-> {aside}"
    assert (now["/a.jpg"], now["/2.jpg"]) == ("aa", "-> /a.jpg")
    assert {r.checksum for r in stored_files(after.store).collect()} == {"aa", "zz"}


@pytest.fixture
def trip(spark):
    """A copied picture, one picture whose dated place another one holds, and one
    that is already in that place under another content's name."""
    sums = {data: hashlib.sha256(data).hexdigest() for data in (b"lake", b"hill", b"town")}
    listed = objects(spark, [("/in/lake.jpg", b"lake"), ("/in/copy.jpg", b"lake"), ("/in/hill.jpg", b"hill"),
                             ("/lib/2024/05/hill.jpg", b"town")])
    store = [(r.path, sums[bytes(r.content)]) for r in listed.collect()] + [("/album/1.jpg", "-> /in/lake.jpg")]
    return sums, listed, library(spark, [], [], store)


def test_organizing_leaves_links_that_lead_to_the_files(spark, trip, tmp_path):
    sums, listed, state = trip
    nothing = spark.createDataFrame([], schemas.PREFERRED_DIRS)
    got = {r.path: (r.checksum, r.final_path) for r in
           scan_and_organize(spark, listed, state, nothing, str(tmp_path), SETTINGS).collect()}
    # Both want hill.jpg; the one already there keeps it and the other is renamed.
    hill = f"/lib/2024/05/hill-{sums[b'hill'][:12]}.jpg"
    lake = got["/in/lake.jpg"][1]
    assert lake in ("/lib/2024/05/lake.jpg", "/lib/2024/05/copy.jpg")
    assert got == {"/in/lake.jpg": (sums[b"lake"], lake), "/in/copy.jpg": (sums[b"lake"], lake),
                   "/in/hill.jpg": (sums[b"hill"], hill), "/lib/2024/05/hill.jpg": (sums[b"town"], "/lib/2024/05/hill.jpg")}
    (snapshot,) = tmp_path.iterdir()
    flags = {r.path: r.is_symlink for r in spark.read.parquet(str(snapshot / "file_paths")).collect()}
    assert flags == {"/in/lake.jpg": True, "/in/copy.jpg": True, "/in/hill.jpg": True, "/lib/2024/05/hill.jpg": False}
