"""Mix sources to target weights by fitting each source's word budget exactly.

A source's budget is first spent on whole repeats of all its documents. What
is left is a subset-sum problem over document lengths: documents are counted by
exact length, an even share of every length is taken, and bounded-knapsack
dynamic programming finds the lengths that fill the rest of the budget. Which
documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from lumicat.llm.common import join_keys, take_lowest, written

WORD = r"[^\x20\x09-\x0D]+"
#: Words left to the dynamic programme once even shares are taken.
KNAPSACK_WORDS = 1 << 15


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most_repeats: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by weight. No target exceeds ``most_repeats``
    times its source's size; the excess is shared again among the others."""
    out = [0.0] * len(sizes)
    left, free = float(sum(sizes)), set(range(len(sizes)))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total > most_repeats * sizes[i]}
        if not full:
            for i in free:
                out[i] = left * weights[i] / total
            break
        for i in full:
            out[i] = float(most_repeats * sizes[i])
            left -= out[i]
        free -= full
    return out


def fill(budget: int, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many documents of each length to take so that their words come as
    near to ``budget`` as can be without passing it.

    ``lengths`` are distinct and positive. An even share of all lengths and
    then the longest that fit bring the budget below ``KNAPSACK_WORDS``; a
    bitset over the sums that can be reached fills that rest.
    """
    whole = int((lengths * counts).sum())
    if budget >= whole:
        return counts.copy()
    spare = min(budget, KNAPSACK_WORDS)
    taken = np.array([int(c) * (budget - spare) // whole for c in counts.tolist()], np.int64)
    rest = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        if rest > KNAPSACK_WORDS:
            more = min((rest - KNAPSACK_WORDS // 2) // int(lengths[i]), int(counts[i] - taken[i]))
            if more > 0:
                taken[i] += more
                rest -= more * int(lengths[i])
    return taken + knapsack(rest, lengths, counts - taken)


def knapsack(budget: int, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bounded subset sum that comes nearest to ``budget`` from below."""
    taken = np.zeros(len(lengths), np.int64)
    mask, reached = (1 << budget + 1) - 1, 1
    parts: list[tuple[int, int]] = []
    by = np.full(budget + 1, -1, np.int64)  # the part that first reached a sum
    for i in np.argsort(-lengths, kind="stable").tolist():
        left, size = min(int(counts[i]), budget // int(lengths[i])), 1
        while left > 0 and not reached >> budget & 1:
            size = min(size, left)
            new = (reached << size * int(lengths[i]) & mask) & ~reached
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8), bitorder="little")
                by[np.flatnonzero(bits)] = len(parts)
                reached |= new
            parts.append((i, size))
            left, size = left - size, size * 2
    at = reached.bit_length() - 1
    while at:
        i, size = parts[by[at]]
        taken[i] += size
        at -= size * int(lengths[i])
    return taken


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """How often each document enters a mix whose sources hold shares by
    weight of the whole table's words.

    Sources in code-point order, null last, take ``weights`` in turn. Returns
    one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source), ``copies`` (times it is taken,
    at most ``most_repeats``) and ``taken`` (``copies * size``). Documents
    without words are never taken. A null source is a source of its own.
    Equal rows are told apart arbitrarily but in the same number on each run.
    Other input columns play no part.
    """
    sized = written(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size")), "sized")
    lengths = written(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "lengths")
    # One row per source, and only its name and size.
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-32-be", "surrogatepass")))
    wanted = targets([r.total for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most_repeats)
    budgets = docs.sparkSession.createDataFrame(
        [(r.source, r.total, w) for r, w in zip(totals, wanted)], "source string, source_size long, target double")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        """One source's lengths: at most the square root of twice its words."""
        size, n = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        repeats = min(int(target // total), most_repeats) if total else 0
        rows["repeats"], rows["more"] = repeats, 0
        real = size > 0
        if repeats < most_repeats and total:
            budget, own, each = round(target) - repeats * total, size[real], n[real]
            more = fill(budget, own, each)
            # Where a few long documents don't fit, others are repeated instead.
            more += fill(budget - int((own * more).sum()), own, each * (most_repeats - repeats) - more)
            rows.loc[real, "more"] = more
        rows.loc[~real, "repeats"] = 0
        return rows[["source", "size", "source_size", "target", "repeats", "more", "n"]]

    quota = written(join_keys(lengths, budgets, ["source"]).groupBy("source").applyInPandas(
        fit, "source string, size long, source_size long, target double, repeats int, more long, n long"), "quota")
    placed = take_lowest(sized, ["source", "size"], [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"], quota)
    copies = F.col("repeats") + F.floor(F.col("more") / F.col("n")).cast("int") + (
        F.col("place") < F.col("more") % F.col("n")).cast("int")
    return placed.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                         (F.col("size") * copies).alias("taken"))
