"""Near duplicates by SimHash: tiled exact comparison of bit fingerprints.

Two fingerprints that differ in at most ``radius`` bits agree completely on
one of ``radius + 1`` blocks of bits. Fingerprints are therefore dealt into
buckets by block value, and inside a bucket all pairs are compared tile by
tile with numpy's exclusive-or and bit count. Tiles are cut in order of
population count, and a pair of tiles whose counts differ by more than the
radius is skipped. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from lumicat.llm.common import part_pairs, written
from lumicat.llm.components import Forest, connected_components

BITS = 64
SEED = 42
TILE = 1024
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, zero when it has no word.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A
    bit is set when it is set in over half of the shingles' XXH64 values."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append([0], ends[:-1] + 1)
    last = max(len(words) - shingle, 0)
    starts, ends = starts[:last + 1], ends[min(shingle, len(words)) - 1:]
    hashed, total = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        spans = zip(starts[at:at + _HASHES_AT_ONCE].tolist(), ends[at:at + _HASHES_AT_ONCE].tolist())
        values = np.array([hashed(joined[a:b], SEED) for a, b in spans], "<u8")
        total += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(starts), bitorder="little").view("<u8")[0])


def _tile_links(values: np.ndarray, part: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one bucket within the radius.
    When ``part`` holds two parts, only pairs across them are compared."""
    weight = np.bitwise_count(values)
    order = np.argsort(weight, kind="stable")
    forest, links = Forest(len(values)), []
    low, high = part.min(), part.max()
    left, right = order[part[order] == low], order[part[order] == high]
    for i in range(0, len(left), TILE):
        a = left[i:i + TILE]
        for j in range(i if low == high else 0, len(right), TILE):
            b = right[j:j + TILE]
            if int(weight[b[0]]) - int(weight[a[-1]]) > radius:
                break
            if int(weight[a[0]]) - int(weight[b[-1]]) > radius:
                continue
            x, y = np.nonzero(np.bitwise_count(values[a][:, None] ^ values[b][None, :]) <= radius)
            links += forest.add(a[x], b[y])
    return links


def close_links(prints: DataFrame, radius: int, part_rows: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints of the long
    column ``print`` wherever two differ in at most ``radius`` bits.

    A bucket of more than ``part_rows`` fingerprints is cut into parts, and
    each pair of parts is a task's unit of work."""
    cuts = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    blocks = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("print", low).bitwiseAND(
            F.lit((1 << (high - low)) - 1)).alias("value"))
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]))
    dealt = prints.select("print", blocks.alias("b")).select("print", "b.*")
    units = part_pairs(dealt, ["block", "value"], "print", part_rows)
    key = ["block", "value", "first", "second"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, key):
            values, part = group["print"].to_numpy(), group["part"].to_numpy()
            if group["first"].iloc[0] != group["second"].iloc[0] and part.min() == part.max():
                continue
            links = _tile_links(values.view(np.uint64), part, radius)
            if links:
                yield pd.DataFrame(values[np.array(links)], columns=["a", "b"])

    return units.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, "a long, b long")


def sorted_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches sorted by it; only the last group of
    a batch is carried over to the next. ``key`` columns are not null."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changed = np.zeros(len(batch), bool)
        for k in key:
            values = batch[k].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), len(batch)]
        if rest and any(rest[-1][k].iloc[-1] != batch[k].iloc[0] for k in key):
            yield pd.concat(rest) if len(rest) > 1 else rest[0]
            rest = []
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(batch.iloc[a:b])
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group rows whose fingerprints are linked, directly or in a chain, by at
    most ``radius`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of the group (null only when all
    its ids are null). Null, empty and blank texts have fingerprint zero and are
    linked like any other. Other input columns play no part.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    marked = written(docs.select(F.col(id_col).alias("doc_id"), prints(F.col(text_col)).alias("print")), "prints")
    distinct = written(marked.groupBy("print").agg(F.min("doc_id").alias("low")), "distinct-prints")
    roots = connected_components(close_links(distinct.select("print"), radius))
    rooted = written(distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "low", F.coalesce("root", "print").alias("root")), "rooted")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "root")
    return marked.join(written(groups.select("print", "component_id"), "groups"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
