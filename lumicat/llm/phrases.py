"""Fixed phrases by Toivonen mining: words that stand together far more often
than their own frequency explains.

A sample of the documents proposes frequent words and word pairs. One pass over
all documents then counts every word, and every longer phrase whose shorter parts
were all proposed. Those are the proposed phrases and their negative border: the
phrases just outside the proposal. A word or pair that turns out frequent although
the sample missed it may be part of longer phrases that were not counted, so
another pass counts just those, until nothing new is frequent.

These passes count hashes, which are short and quick to add up; a collision can
only make a phrase look more frequent. The last pass counts the phrases found
frequent by their words, so results are exact whatever the sample holds.

Tasks know phrases found so far as a bit array of bounded size. A full array lets
more phrases be counted than needed and never fewer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from lumicat.llm.common import written
from lumicat.session import ship_package

UNKNOWN = "und"
MAX_FILTER_BYTES = 16 << 20
#: Bytes with A-Z in lower case and everything that ends a piece as a full stop.
_LOWER = bytes(ord(".") if b in b".,;:!?\n\v\f\r" else b for b in bytes(range(256)).lower())
_PROBES = 3
_SEGMENT_BITS = 1 << 19
_CHARS_AT_ONCE = 1 << 22
#: The last bit of a hash is 0 for words and pairs and 1 for three words.
_SHORT = ~np.uint64(1)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of two parts in this order, from theirs."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) ^ second
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) & np.uint64(bits - 1) for i in range(_PROBES)])


class Proposal:
    """Phrases held as bits; it never denies one that it holds."""

    def __init__(self, packed: np.ndarray):
        self._packed = packed

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = _positions(hashes, len(self._packed) * 8)
        return (self._packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def propose(phrases: DataFrame, max_bytes: int = MAX_FILTER_BYTES, bits_each: int = 16) -> Proposal:
    """The proposal that holds every ``hash`` of ``phrases``. Tasks set the bits of
    one segment each; only the finished array, of at most ``max_bytes``, reaches
    the driver."""
    bits = _SEGMENT_BITS
    while bits < min(phrases.count() * bits_each, max_bytes * 8):
        bits *= 2

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(_positions(batch["hash"].to_numpy().view(np.uint64), bits)).astype(np.int64)
            yield pd.DataFrame({"segment": at // _SEGMENT_BITS, "at": at % _SEGMENT_BITS})

    def pack(segment: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(_SEGMENT_BITS, bool)
        held[segment["at"].to_numpy()] = True
        return pd.DataFrame({"segment": segment["segment"].iloc[:1], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    packed = np.zeros(bits // 8, np.uint8)
    places = phrases.select("hash").mapInPandas(place, "segment long, at long").distinct()
    for row in places.groupBy("segment").applyInPandas(pack, "segment long, bits binary").collect():
        start = row["segment"] * _SEGMENT_BITS // 8
        packed[start:start + _SEGMENT_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return Proposal(packed)


def _words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of ``texts``, and their order in all pieces by number.
    Number 0 is the end of a piece."""
    joined = ".".join(text or "" for text in texts).encode("utf-8", "replace").translate(_LOWER)
    spaced = pa.array([(b". " + joined.replace(b".", b" . ")).rstrip(b" \t")], pa.binary()).cast(pa.string())
    words = pc.ascii_split_whitespace(spaced).flatten().dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64)


@dataclass
class BlockPhrases:
    """The phrases of one, two and three words in a block of texts of one
    language: their words by number, hashes and counts."""

    words: pa.Array
    places: list[tuple[np.ndarray, ...]]
    hashes: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, lang: str, texts: list[str | None], proposals: list[Proposal]) -> BlockPhrases:
        """Phrases whose parts the last of ``proposals`` holds, unless an earlier
        one held them too. Only a first pass has words. Without proposals, there are
        all words and pairs."""
        words, ids = _words(texts)
        seed = xxhash.xxh32_intdigest(lang)
        own = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words)) & _SHORT
        everything = np.arange(1, len(words) if len(proposals) < 2 else 1)
        out = cls(words, [(everything,)], [own[everything]], [np.bincount(ids, minlength=len(words))[everything]])

        inside = ids > 0
        joined = inside[:-1] & inside[1:]
        held = [p.holds(own)[ids] for p in proposals]
        out._add(own, ids, np.flatnonzero(joined & _fresh([h[:-1] & h[1:] for h in held], len(joined))), 2)
        if proposals:
            at = np.flatnonzero(joined[:-1] & joined[1:])
            at = at[held[-1][at] & held[-1][at + 1] & held[-1][at + 2]]
            first, second = (_mixed(own[ids[i]], own[ids[i + 1]]) & _SHORT for i in (at, at + 1))
            # A proposal may hold a pair by chance without holding its words.
            out._add(own, ids, at[_fresh([h[at] & h[at + 1] & h[at + 2] & p.holds(first) & p.holds(second)
                                          for h, p in zip(held, proposals)], len(at))], 3)
        return out

    def _add(self, own: np.ndarray, ids: np.ndarray, at: np.ndarray, n: int) -> None:
        """Add the different phrases of ``n`` words that start at ``at``."""
        places, counts = _different([ids[at + i] for i in range(n)], len(own))
        hashes = own[places[0]]
        for more in places[1:]:
            hashes = _mixed(hashes, own[more]) & _SHORT
        self.places.append(places)
        self.hashes.append(hashes | np.uint64(n == 3))
        self.counts.append(counts)

    def spelled(self, wanted: Proposal) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """``(n, phrases, counts)`` of the phrases that ``wanted`` holds, after the
        number of all words as the count of a phrase without words."""
        yield 0, pa.array([""]), np.array([self.counts[0].sum()])
        for places, hashes, counts in zip(self.places, self.hashes, self.counts):
            held = wanted.holds(hashes)
            yield len(places), pc.binary_join_element_wise(*[self.words.take(pa.array(at[held])) for at in places], " "), counts[held]


def _different(columns: list[np.ndarray], words: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The different rows of ``columns``, numbers below ``words``, and their counts."""
    if words ** len(columns) >= 2**63:
        rows, counts = np.unique(np.stack(columns, 1), axis=0, return_counts=True)
        return tuple(rows.T), counts
    keys = columns[0]
    for more in columns[1:]:
        keys = keys * words + more
    keys, counts = np.unique(keys, return_counts=True)
    places = []
    for _ in columns[1:]:
        keys, last = np.divmod(keys, words)
        places.append(last)
    return (keys, *reversed(places)), counts


def _fresh(held: list[np.ndarray], size: int) -> np.ndarray:
    """Held by the last and by none before it."""
    out = held[-1].copy() if held else np.ones(size, bool)
    for earlier in held[:-1]:
        out &= ~earlier
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str | None]]]:
    """Texts of one language at a time, enough of them to add up counts well."""
    waiting: dict[str, list[str | None]] = {}
    size: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            waiting.setdefault(lang, []).append(text)
            size[lang] += len(text or "")
            if size[lang] >= _CHARS_AT_ONCE:
                yield lang, waiting.pop(lang)
                del size[lang]
    yield from waiting.items()


def count_hashes(docs: DataFrame, proposals: list[Proposal]) -> DataFrame:
    """``(hash, f)`` of the phrases that one pass over ``docs`` counts."""
    shared = docs.sparkSession.sparkContext.broadcast(proposals)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _blocks(batches):
            found = BlockPhrases.of(lang, texts, shared.value)
            for hashes, counts in zip(found.hashes, found.counts):
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64())], ["hash", "f"])

    return docs.mapInArrow(count, "hash long, f long").groupBy("hash").agg(F.sum("f").alias("f"))


def count_spelled(docs: DataFrame, proposals: list[Proposal], wanted: Proposal) -> DataFrame:
    """``(lang, n, phrase, f)`` of the phrases that ``wanted`` holds. Counts are
    added up per block of texts first, so a frequent phrase is no hot key."""
    shared = docs.sparkSession.sparkContext.broadcast((proposals, wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _blocks(batches):
            for n, phrases, counts in BlockPhrases.of(lang, texts, shared.value[0]).spelled(shared.value[1]):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(phrases)), pa.repeat(pa.scalar(n, pa.int32()), len(phrases)),
                     phrases, pa.array(counts, pa.int64())], ["lang", "n", "phrase", "f"])

    return docs.mapInArrow(count, "lang string, n int, phrase string, f long").groupBy("lang", "n", "phrase").agg(
        F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame, least: int = 10, sample_share: float = 0.2, least_sampled: int = 2,
                     seed: int = 7) -> DataFrame:
    """``(lang, n, phrase, f)`` of every phrase of one to three words that occurs
    at least ``least`` times in the language's documents (lang, text), and each
    language's number of words, with ``n`` 0."""
    known = written(count_hashes(docs.sample(sample_share, seed), []).filter(F.col("f") >= least_sampled), "proposed")
    proposals = [propose(known)]
    found = written(count_hashes(docs, proposals).filter(F.col("f") >= least), "frequent")
    # Hashes of words and pairs are even.
    while not found.filter("hash % 2 = 0").join(known, "hash", "left_anti").isEmpty():
        known = found
        proposals.append(propose(known))
        found = written(found.unionByName(count_hashes(docs, proposals).filter(F.col("f") >= least)), "frequent")
    everything = propose(found)
    return written(count_spelled(docs, [everything], everything).filter((F.col("f") >= least) | (F.col("n") == 0)), "phrases")


def _cut(a: str, left: str, right: str, k: int) -> Column:
    """Score, place and both counts of one way to cut a phrase in two. Decimals
    hold products of counts that pass 64 bits."""
    return F.expr(f"""struct(CAST((CAST({a} AS DECIMAL(19, 0)) * CAST({a} AS DECIMAL(19, 0)) * 1000000BD)
        div (CAST({left} AS DECIMAL(19, 0)) * CAST({right} AS DECIMAL(19, 0))) AS BIGINT) AS score,
        {k} AS k, {left} AS l, {right} AS r)""")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10,
                 covered_percent: int = 50, top: int = 2000, **mining) -> DataFrame:
    """The ``top`` phrases of two or three words of each language by how much more
    often they occur than their parts suggest.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of its two parts, the language's number of words ``n``, and ``score``:
    a * a / (l * r) in millionths, by the cut that scores lowest. A phrase is left
    out when a longer frequent phrase holds it and occurs at least
    ``covered_percent`` percent as often.

    Words are divided by blanks and tabs, phrases end at ``.,;:!?`` and line
    breaks, and A-Z count as lower case. Null text has no words. Null languages
    count as one language, ``und``. Repeated rows count as often as they occur.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    found = frequent_phrases(rows, least, **mining)
    total = found.filter("n = 0").select("lang", F.col("f").alias("words"))
    part = lambda name: found.filter("n IN (1, 2)").select("lang", F.col("phrase").alias(name + "_words"), F.col("f").alias(name))
    words = F.split("phrase", " ")
    phrases = found.filter("n > 1").select(
        "lang", "n", "phrase", F.col("f").alias("a"), words[0].alias("head_words"),
        F.array_join(F.slice(words, 2, 2), " ").alias("rest_words"),
        F.when(F.col("n") == 3, F.array_join(F.slice(words, 1, 2), " ")).alias("most_words"),
        F.when(F.col("n") == 3, words[2]).alias("last_words"))
    for name in ("head", "rest", "most", "last"):
        phrases = phrases.join(part(name), ["lang", name + "_words"], "left")
    scored = phrases.withColumn("cut", F.least(_cut("a", "head", "rest", 1), F.coalesce(
        F.when(F.col("n") == 3, _cut("a", "most", "last", 2)), _cut("a", "head", "rest", 1))))
    scored = written(scored.select("lang", "n", "phrase", "a", "cut.l", "cut.r", "cut.score", "most_words", "rest_words"), "scored")
    covering = scored.filter("n = 3").select("lang", F.explode(F.array("most_words", "rest_words")).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covering, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A first choice among slices of each language bounds what one task ranks.
    sliced = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(32))).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).filter(F.col("place") <= top)
    ranked = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r",
                                                                      F.col("words").alias("n"), "score")

