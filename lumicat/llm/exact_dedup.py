"""Exact duplicates by two-pass Bloom filtering.

The first pass marks, for every text hash, a few positions of one large bit
array, and notes the positions that are marked more than once. A hash that
occurs twice has all its positions among those, so the second pass sends only
such rows through a shuffle; all other rows are unique and pass straight
through.

Positions are counted segment by segment on the executors. Only the finished
filter, of at most ``max_filter_bytes``, reaches the driver and the tasks. A
corpus too large for that bound gets a fuller filter: more unique rows are
then shuffled needlessly, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lumicat.llm.common import written

MAX_FILTER_BYTES = 32 << 20
PROBES = 3
BITS_PER_ROW = 16
_SEGMENT_BITS = 1 << 19


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The ``PROBES`` bit positions of each 64-bit hash, one row each."""
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) & np.uint64(bits - 1) for i in range(PROBES)])


def repeated_filter(hashes: DataFrame, rows: int, max_bytes: int = MAX_FILTER_BYTES) -> np.ndarray:
    """Bits (as bytes) of the positions that two or more rows of the single
    long column ``hashes`` mark."""
    bits = _SEGMENT_BITS
    while bits < min(rows * BITS_PER_ROW, max_bytes * 8):
        bits *= 2

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.iloc[:, 0].to_numpy().view(np.uint64)
            found = _positions(own, bits)
            # A row whose own positions coincide must not count as repeated.
            found.sort(axis=0)
            fresh = np.ones(found.shape, bool)
            fresh[1:] = found[1:] != found[:-1]
            places, counts = np.unique(found[fresh], return_counts=True)
            segment, inside = places // np.uint64(_SEGMENT_BITS), (places % np.uint64(_SEGMENT_BITS)).astype("<u4")
            cuts = np.flatnonzero(np.diff(segment)) + 1
            parts = list(zip(np.split(inside, cuts), np.split(counts > 1, cuts))) if len(places) else []
            yield pd.DataFrame({"segment": segment[np.append([0], cuts)[:len(parts)]].astype("int32"),
                                "once": [at[~twice].tobytes() for at, twice in parts],
                                "again": [at[twice].tobytes() for at, twice in parts]})

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by segment, so one segment is held at a time."""
        current, one, two = None, np.zeros(_SEGMENT_BITS, bool), np.zeros(_SEGMENT_BITS, bool)
        for batch in batches:
            for segment, once, again in zip(batch["segment"], batch["once"], batch["again"]):
                if segment != current:
                    if current is not None:
                        yield pd.DataFrame({"segment": [current], "bits": [np.packbits(two).tobytes()]})
                    current = segment
                    one[:] = two[:] = False
                at = np.frombuffer(once, "<u4")
                two[at] |= one[at]
                one[at] = True
                at = np.frombuffer(again, "<u4")
                one[at] = two[at] = True
        if current is not None:
            yield pd.DataFrame({"segment": [current], "bits": [np.packbits(two).tobytes()]})

    marks = hashes.mapInPandas(mark, "segment int, once binary, again binary")
    segments = marks.repartition("segment").sortWithinPartitions("segment").mapInPandas(
        combine, "segment int, bits binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in segments.collect():
        start = row["segment"] * _SEGMENT_BITS // 8
        out[start:start + _SEGMENT_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Group rows with identical text; the row with the largest id stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the
    UTF-8 text). Null text counts as empty text. A null id ranks below all
    others. When rows repeat both id and text, exactly one of them is kept.
    Other input columns play no part.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = written(docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                                  F.monotonically_increasing_id().alias("row")), "digests")
    hashed = digests.withColumn("hash", F.xxhash64("text_sha256"))
    bits = repeated_filter(hashed.select("hash"), digests.count(), max_filter_bytes)
    shared = digests.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        at = _positions(hashes.to_numpy().view(np.uint64), len(shared.value) * 8)
        hit = shared.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1
        return pd.Series(hit.all(axis=0))

    flagged = written(hashed.withColumn("maybe", maybe_repeated("hash")).drop("hash"), "flagged")
    unique = flagged.filter(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    repeated = flagged.filter("maybe")
    groups = written(repeated.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size")), "groups")
    grouped = repeated.join(groups, "text_sha256").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)
