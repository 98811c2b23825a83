"""Words that repeat in place: stretches in which one phrase follows itself again
and again, as stuck generators and broken exports produce.

Runs are found as maximal pairs. Two places of a text that start the same words,
that differ in the word before and in the word after the shared part, and that lie
close enough for the shared parts to overlap, are the first and second period of a
run, which needs no further extension.

Suffixes are sorted by doubling, and the tree of their common prefixes is visited
bottom-up. Every interval keeps its places in text order with the word before each.
In a run, the second period is the nearest later place with the same words, so each
merged place is compared with its neighbours only, and the smaller side is always
merged into the larger.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lumicat.session import ship_package

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _ranks(ids: np.ndarray, least: int) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4 ... words, until all differ.
    Stops early when no ``least`` words occur twice: then there is no run."""
    levels, size = [np.unique(ids, return_inverse=True)[1] + 1], 1
    while True:
        ranks = levels[-1]
        if size * 2 > least >= size and len(np.unique(ranks)) == len(ranks):
            return []
        if ranks.max() == len(ranks):
            return levels
        second = np.zeros(len(ranks), np.int64)
        second[:-size or None] = ranks[size:] if size < len(ranks) else 0
        levels.append(np.unique(ranks * (len(ranks) + 1) + second, return_inverse=True)[1] + 1)
        size *= 2


def _common_prefixes(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the next one in ``order``."""
    n = len(order)
    one, two, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[level], [-1, -2])
        same = ranks[np.minimum(one, n)] == ranks[np.where(two < n, two, n + 1)]
        # Equal ranks of suffixes shorter than the level's words do not occur.
        step = same.astype(np.int64) << level
        one, two, shared = one + step, two + step, shared + step
    return shared


def runs_of(words: list[str], least_words: int = 24, least_periods: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period: a stretch of
    at least ``least_words`` words and ``least_periods`` periods that no neighbour
    extends. The period is the smallest one."""
    n = len(words)
    if n < least_words:
        return []
    known: dict[str, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, n)
    # Both periods of a pair share all of the run but one period.
    least_shared = -(-least_words * (least_periods - 1) // least_periods)
    levels = _ranks(ids, least_shared)
    if not levels:
        return []
    order = np.argsort(levels[-1])
    shared = _common_prefixes(levels, order)
    before = np.append([-1], ids[:-1]).tolist()

    # Merging neighbours by falling common prefix visits the tree bottom-up.
    edges = np.flatnonzero(shared >= least_shared)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    places: dict[int, list[int]] = {}
    head: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}

    def root(at: int) -> int:
        while head.get(at, at) != at:
            head[at] = at = head.get(head[at], head[at])
        return at

    for edge, common in zip(edges.tolist(), shared[edges].tolist()):
        small, large = root(edge), root(edge + 1)
        own = places.setdefault(small, [int(order[small])])
        into = places.setdefault(large, [int(order[large])])
        if len(own) > len(into):
            small, large, own, into = large, small, into, own
        for place in own:
            at = bisect_left(into, place)
            for first, second in ((into[at - 1], place) if at else (0, 0), (place, into[at]) if at < len(into) else (0, 0)):
                period = second - first
                length = common + period
                if period and before[first] != before[second] and length >= max(least_words, least_periods * period):
                    found[first, length] = min(period, found.get((first, length), period))
        _merge(into, own)
        head[small] = large
        del places[small]
    return sorted((start, length, period) for (start, length), period in found.items())


def _merge(into: list[int], own: list[int]) -> None:
    """Add the sorted ``own`` to the sorted ``into``; cheap where they hardly mix."""
    mixed = into and own[0] < into[-1]
    into.extend(own)
    if mixed:
        into.sort()


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """``words`` with only the first period of each run."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(dropped).tolist()) if not inside] if runs else words


def collapse_repetition(docs: DataFrame, text_col: str = "text", least_words: int = 24,
                        least_periods: int = 3) -> DataFrame:
    """``docs`` with ``repetition``: the text's runs, each with ``start`` (number
    of its first word), ``length`` and ``period`` in words, and ``collapsed``, the
    words joined by single spaces with only the first period of each run.

    Words are divided by blanks, tabs and line breaks. A text without words,
    null included, has no runs and collapses to an empty text. Rows are treated one
    by one, so repeated rows and ids do no harm; a column named ``repetition`` is
    replaced. A text's memory grows with its own length only.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def repetition(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = _WORDS.findall(text or "")
                runs = runs_of(words, least_words, least_periods)
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs],
                             " ".join(without_repeats(words, runs))))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"], dtype=object)

    return docs.withColumn("repetition", repetition(F.col(text_col)))


def repetition_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of runs, its most repeated run (by exact number of
    periods, then smallest start and period; nulls without a run), and digests of
    all runs and of the collapsed text."""
    found = collapse_repetition(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text")
    more_periods = """aggregate(runs, runs[0], (best, run) -> IF(
        CAST(run.length AS DECIMAL(19, 0)) * best.period > CAST(best.length AS DECIMAL(19, 0)) * run.period, run, best))"""
    lines = "array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n'), '')"
    top = found.select("doc_id", "repetition.*").withColumn("top", F.expr(f"IF(size(runs) > 0, {more_periods}, null)"))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
