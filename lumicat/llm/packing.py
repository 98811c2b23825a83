"""Pack tokenised documents into sequences by minimum bin slack.

Pieces are counted by length, and there are at most ``capacity`` lengths. For
each sequence, bitset subset-sum dynamic programming over the available
lengths finds the fullest feasible combination, which is then removed as often
as the counts allow. So the search depends on the number of distinct lengths,
not on the number of documents. Pieces are matched with the places of their
length afterwards.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from lumicat.llm.common import take_lowest, written

CACHED_WORDS = 1_000_000
#: Few, because memory that a worker once took stays with it in later jobs.
TEXTS_AT_ONCE = 64


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    A byte-level tokenizer never joins a space with what stands before it, so
    texts are cut before single spaces and the ids of frequent words are
    remembered. A text with white space after a space is encoded whole."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text. Words new to ``TEXTS_AT_ONCE`` texts are encoded together."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            cut = [self._words(text) for text in texts[i:i + TEXTS_AT_ONCE]]
            new = {word for words in cut for word in words if word not in self.known}
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = {word for words in cut for word in words}
            at_once = list(new)
            self.known.update(zip(at_once, self._encode(at_once)))
            for words in cut:
                yield b"".join(map(self.known.__getitem__, words))

    @staticmethod
    def _words(text: str) -> list[str]:
        first, *rest = text.split(" ")
        if not all(rest) or any(map(str.isspace, {w[0] for w in rest})):
            return [text]
        return [first, *map(" ".__add__, rest)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def shared_encoder(path: str) -> Encoder:
    """One encoder per process, so that a worker's later tasks know the words of
    its earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def fullest(capacity: int, lengths: list[int], counts: list[int]) -> list[tuple[int, int]]:
    """The longest available length with the combination of others that fills
    ``capacity`` best: pairs of position and number. ``lengths`` fall."""
    first = next(i for i, n in enumerate(counts) if n)
    room = capacity - lengths[first]
    reached, steps = 1, []
    mask = (1 << room + 1) - 1
    for i in range(first, len(lengths)):
        left, size = min(counts[i] - (i == first), room // lengths[i]), 1
        while left > 0:
            size = min(size, left)
            steps.append((i, size, reached))
            reached |= reached << size * lengths[i] & mask
            left, size = left - size, size * 2
        if reached >> room & 1:
            break
    at, chosen = reached.bit_length() - 1, {first: 1}
    for i, size, before in reversed(steps):
        if not before >> at & 1:
            chosen[i] = chosen.get(i, 0) + size
            at -= size * lengths[i]
    return list(chosen.items())


def plan_bins(capacity: int, counts: dict[int, int]) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: rows ``(length, first place, end place, first
    sequence, number in each sequence, offset)``. The pieces of a length at
    places from ``first`` to before ``end`` go to consecutive sequences."""
    lengths = sorted(counts, reverse=True)
    left, used = [counts[n] for n in lengths], [0] * len(lengths)
    rows, sequence = [], 0
    while any(left):
        chosen = fullest(capacity, lengths, left)
        times = min(left[i] // n for i, n in chosen)
        offset = 0
        for i, n in chosen:
            rows.append((lengths[i], used[i], used[i] + n * times, sequence, n, offset))
            used[i] += n * times
            left[i] -= n * times
            offset += n * lengths[i]
        sequence += times
    return rows


def token_pieces(docs: DataFrame, tokenizer_path: str, text_col: str = "text", capacity: int = 2048,
                 end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The columns of ``docs`` but the text, with ``piece``, ``start``,
    ``length`` and ``ids_crc32`` for each piece of its token ids followed by
    ``end_id``, and on request the ``ids`` themselves (little-endian unsigned
    32-bit). Only texts over ``capacity`` are cut; all pieces but the first
    are full. Null text is empty."""
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long"
                  + ", ids: binary" * keep_ids + ">>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(tokenizer_path)
        for batch in batches:
            found = encoder.ids([text or "" for text in batch])
            while part := [pieces_of(ids + end) for ids in islice(found, TEXTS_AT_ONCE)]:
                yield pd.Series(part, dtype=object)

    def pieces_of(ids: bytes) -> list[dict]:
        total, start, out = len(ids) // 4, 0, []
        while start < total:
            stop = start + (total - start - 1) % capacity + 1
            part = ids[4 * start:4 * stop]
            out.append({"piece": len(out), "start": start, "length": stop - start, "ids_crc32": zlib.crc32(part)}
                       | ({"ids": part} if keep_ids else {}))
            start = stop
        return out

    rest = [c for c in docs.columns if c != text_col]
    return docs.select(*rest, F.explode(cut(F.col(text_col))).alias("piece")).select(*rest, "piece.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as can
    be found.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of its
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place in the sequence, without gaps from 0), and on request
    ``ids``. A null or empty text is a piece of one end token. Rows with equal
    or null ids are packed one by one. Other input columns play no part.
    """
    pieces = written(token_pieces(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                                  tokenizer_path, "text", capacity, keep_ids=keep_ids), "pieces")
    # At most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        [(row[0], row[1:]) for row in plan_bins(capacity, counts)],
        "length long, run struct<first: long, end: long, sequence: long, each: long, offset: long>")
    runs = plan.groupBy("length").agg(F.sort_array(F.collect_list("run")).alias("runs"))
    placed = take_lowest(pieces, ["length"], [F.xxhash64("doc_id", "piece"), "doc_id", "piece"], runs)
    run = F.element_at(F.filter("runs", lambda r: (r["first"] <= F.col("place")) & (F.col("place") < r["end"])), 1)
    within = F.col("place") - F.col("run.first")
    return placed.withColumn("run", run).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("run.sequence") + F.floor(within / F.col("run.each"))).cast("long").alias("sequence_id"),
        (F.col("run.offset") + within % F.col("run.each") * F.col("length")).cast("long").alias("offset"),
        *["ids"] * keep_ids)
