"""Applying plans whose rows meet at one path: no content may be lost, and a
second application changes nothing."""

import datetime as dt

import pytest

from lumicat import schemas
from lumicat.plans.apply import apply_plan

NOW = dt.datetime(2024, 5, 1)


def files(*pairs):
    return [(path, "file", None, checksum, 1, NOW) for path, checksum in pairs]


CASES = {
    "link and move at one path": (
        files(("/a", "A"), ("/p", "A"), ("/b", "B")),
        [("A", 0, "keep", None, "/a", "x"), ("A", 9, "link", "/a", "/p", "x"), ("B", 0, "move", "/b", "/p", "x")],
        {"/a": "A", "/p": "B"}),
    "chain of moves": (
        files(("/a", "A"), ("/p", "B")),
        [("A", 0, "move", "/a", "/p", "x"), ("B", 0, "move", "/p", "/q", "x")],
        {"/p": "A", "/q": "B"}),
    "link where a content leaves": (
        files(("/a", "A"), ("/p", "B")),
        [("A", 1, "link", "/a", "/p", "x"), ("B", 0, "move", "/p", "/q", "x")],
        {"/a": "A", "/p": None, "/q": "B"}),
    "link over another content's file": (
        files(("/a", "A"), ("/p", "B")), [("A", 1, "link", "/a", "/p", "x")], {"/a": "A", "/p": "B"}),
}


@pytest.mark.parametrize("case", CASES)
def test_nothing_is_lost(spark, case):
    stored, rows, want = CASES[case]
    plan = spark.createDataFrame(rows, schemas.PLAN)
    once = apply_plan(spark.createDataFrame(stored, schemas.STORE), plan, NOW)
    first = sorted(once.collect())
    assert {r.path: r.checksum for r in first} == want
    assert sorted(apply_plan(spark.createDataFrame(first, schemas.STORE), plan, NOW).collect()) == first
