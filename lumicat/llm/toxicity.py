"""Toxicity of texts whose writers hide words: ``1d10t``, ``s t u p i d``,
``loooser``.

What was written is taken as a noisy copy of what was meant. Each odd-looking word
becomes a lattice of readings: a sign may stand for a letter, for nothing or for a
word's end, and a letter held down for one or two. Viterbi decoding picks the
likeliest path under a character model of the whole corpus. The restored words are
then scored with word stems learned from labelled texts.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lumicat.llm.common import written
from lumicat.llm.quality import label_sample
from lumicat.session import ship_package

#: Letters that digits and signs stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "*": "aeiou", "#": "aeiou"}
#: Signs around a word that are not part of it.
EDGES = ".,;:!?\"'()[]{}<>…«»„“”‘’*#%&/\\-_=~^`"
#: What a reading costs, as the negative logarithm of its probability.
STANDS_FOR, LEFT_OUT, HELD_DOWN = 1.0, 4.0, 0.5

_SPACED = re.compile(r"(?<![^\W_])(?:[^\W\d_][\s._*-]{1,3}){3,}[^\W\d_](?![^\W_])")
_HELD = re.compile(r"(.)\1\1")
_SYMBOLS = 28  # a word's end, a to z, any other letter
_CONTEXTS = _SYMBOLS ** 3
_STEM_LETTERS = range(4, 9)
_CHARS_AT_ONCE = 1 << 20
_KNOWN_WORDS = 500_000


def _symbol(char: str) -> int:
    base = unicodedata.normalize("NFD", char.lower())[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 27 if char.isalpha() else 0


class _Symbols:
    """The symbol of every character, worked out when first needed."""

    table: np.ndarray | None = None

    @classmethod
    def of(cls, text: str) -> np.ndarray:
        if cls.table is None:
            cls.table = np.array([_symbol(chr(i)) if not 0xD800 <= i < 0xE000 else 0 for i in range(1 << 16)], np.uint8)
        return cls.table[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), 0xFFFF)].astype(np.int64)


def letter_sequences(text: str) -> np.ndarray:
    """How often each symbol follows three others of its word in ``text``."""
    counts = np.zeros(_CONTEXTS * _SYMBOLS, np.int64)
    for at in range(0, len(text), _CHARS_AT_ONCE):
        s = np.concatenate([[0, 0, 0], _Symbols.of(text[at:at + _CHARS_AT_ONCE]), [0]])
        third, second, first, own = s[:-3], s[1:-2], s[2:-1], s[3:]
        second = np.where(first == 0, 0, second)
        third = np.where(second == 0, 0, third)
        keys = ((third * _SYMBOLS + second) * _SYMBOLS + first) * _SYMBOLS + own
        counts += np.bincount(keys[(first > 0) | (own > 0)], minlength=len(counts))
    return counts


def letter_costs(counts: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """Cost of each symbol after three others; rare contexts lean on shorter ones."""
    share = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for known in range(4):
        seen = counts.reshape(-1, _SYMBOLS ** known, _SYMBOLS).sum(axis=0).astype(float)
        shorter = np.tile(share.reshape(-1, _SYMBOLS), (len(seen) // (share.size // _SYMBOLS), 1))
        share = (seen + weight * shorter) / (seen.sum(axis=1, keepdims=True) + weight)
    return -np.log(share).astype(np.float32).ravel()


@dataclass
class Restorer:
    """Reads words as they were meant."""

    costs: np.ndarray
    _read: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def words(self, text: str) -> list[str]:
        """The restored words of a lower-case text, in order."""
        out = []
        for token in _SPACED.sub(lambda m: re.sub(r"[\s._*-]+", "\0", m[0]), text).split():
            found = self._read.get(token)
            if found is None:
                if len(self._read) > _KNOWN_WORDS:
                    self._read.clear()
                found = self._read[token] = self.read(token)
            out += found
        return out

    def read(self, token: str) -> tuple[str, ...]:
        core = token.strip(EDGES)
        if core.isalpha() and not _HELD.search(core):
            return (core,)
        if not any(map(str.isalpha, core)):
            return ()
        return tuple(self._decode([self._readings(c, len(list(run))) for c, run in groupby(core)]).split())

    @staticmethod
    def _readings(char: str, times: int) -> list[tuple[str, float]]:
        if char.isalpha():
            return [(char * times, 0.0)] if times < 3 else [(char, HELD_DOWN), (char * 2, HELD_DOWN)]
        if char == "\0":
            return [("", 0.0), (" ", HELD_DOWN)]
        letters = [(c * min(times, 2), STANDS_FOR * times) for c in LOOKALIKES.get(char, "")]
        return letters + [("", LEFT_OUT if letters else 0.0), (" ", STANDS_FOR)]

    def _decode(self, lattice: list[list[tuple[str, float]]]) -> str:
        """The cheapest path. Paths that end in the same three symbols go on alike,
        so only the best of them is kept."""
        best: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for readings in [*lattice, [(" ", 0.0)]]:
            step: dict[int, tuple[float, tuple]] = {}
            for context, (cost, path) in best.items():
                for letters, extra in readings:
                    at, total = context, cost + extra
                    for c in letters:
                        symbol = _symbol(c)
                        if symbol or at:
                            total += self.costs[at * _SYMBOLS + symbol]
                        at = (at * _SYMBOLS + symbol) % _CONTEXTS if symbol else 0
                    if at not in step or total < step[at][0]:
                        step[at] = (total, (path, letters))
            best = step
        path, out = min(best.values(), key=lambda found: found[0])[1], []
        while path:
            path, letters = path
            out.append(letters)
        return "".join(reversed(out))


def fit_letters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The character model's costs, from all texts of ``docs``. Its table has a
    fixed size, whatever the corpus."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_CONTEXTS * _SYMBOLS, np.int64)
        for batch in batches:
            total += letter_sequences(" ".join(t for t in batch.iloc[:, 0] if t))
        found = np.flatnonzero(total)
        yield pd.DataFrame({"at": found, "n": total[found]})

    counted = docs.select(F.col(text_col).cast("string")).mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    counts = np.zeros(_CONTEXTS * _SYMBOLS, np.int64)
    counts[found["at"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return letter_costs(counts)


@dataclass
class ToxicWords:
    """Words and stems with the share of label 1 among the texts that have them.
    Stems end in ``-``."""

    restorer: Restorer
    shares: dict[str, float]
    _known: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """The chance that at least one word makes the text toxic."""
        clean = 1.0
        for word in set(self.restorer.words((text or "").lower())):
            share = self._known.get(word)
            if share is None:
                if len(self._known) > _KNOWN_WORDS:
                    self._known.clear()
                share = self._known[word] = max(self.shares.get(f, 0.0) for f in [word, *stems(word)])
            clean *= 1 - share
        return 1 - clean


def stems(word: str) -> list[str]:
    return [word[:n] + "-" for n in _STEM_LETTERS if n < len(word)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_per_label: int = 20_000, most_words: int = 20_000,
                 doubt: float = 5.0) -> ToxicWords:
    """Learn from at most ``sample_per_label`` texts of label 0 and as many of
    label 1, picked by a hash of the id, and keep at most ``most_words`` words.

    In toxic texts a word counts once for each different word before it, so that
    copies of one text count as one. A stem counts without the letter that follows it
    most often, so that one word does not speak for all that begin like it. ``doubt`` is how many average texts each word is thought to have besides.
    Ids without a text and null ids or labels play no part. Without labelled
    texts, every score is 0.
    """
    ship_package(docs.sparkSession)
    restorer = Restorer(fit_letters(docs, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(restorer.costs)

    @F.pandas_udf("array<struct<word: string, before: long>>")
    def words_in(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Restorer(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                words = reader.words((text or "").lower())
                first = dict(zip(reversed(words), reversed(["", *words[:-1]])))
                rows.append([{"word": w, "before": zlib.crc32(b.encode("utf-8", "replace"))} for w, b in first.items()])
            yield pd.Series(rows)

    # The sample has at most 2 * sample_per_label ids.
    picked = label_sample(labels, id_col, label_col, sample_per_label)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    rows = written(texts.select("label", words_in("text").alias("words")), "labelled-words")
    base = rows.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    found = rows.select("label", F.explode("words").alias("w")).select("label", "w.*")
    toxic = written(found.filter("label = 1").groupBy("word").agg(F.count_distinct("before").alias("n")), "toxic-words")
    clean = found.filter("label = 0").groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    starts = F.filter(F.transform(F.lit(list(_STEM_LETTERS)), lambda n: F.when(n < F.length("word"), F.struct(
        F.concat(F.substring("word", F.lit(1), n), F.lit("-")).alias("stem"), F.substring("word", n + 1, F.lit(1)).alias("next")))),
        lambda s: s.isNotNull())
    stem_rows = toxic.select("n", F.explode(starts).alias("s")).groupBy("s.stem", "s.next").agg(F.sum("n").alias("n")).groupBy(
        "stem").agg((F.sum("n") - F.max("n")).alias("toxic"))
    known = written(toxic.select("word", F.col("n").alias("toxic")).unionByName(
        stem_rows.select(F.col("stem").alias("word"), "toxic")).filter("toxic >= 3"), "toxic-stems")
    in_clean = clean.select(F.explode(F.concat(F.array("word"), F.transform(starts, lambda s: s["stem"]))).alias("word"), "n") \
        .join(known, "word", "left_semi").groupBy("word").agg(F.sum("n").alias("clean"))
    share = (F.col("toxic") + doubt * base) / (F.col("toxic") + F.coalesce("clean", F.lit(0)) + doubt)
    telling = known.join(in_clean, "word", "left").select("word", "toxic", share.alias("share")).filter("share >= 0.5")
    kept = telling.orderBy(F.desc("toxic"), "word").limit(most_words).collect()
    return ToxicWords(restorer, {r.word: r.share for r in kept})


def toxicity_scores(docs: DataFrame, model: ToxicWords, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: 0 to 1, higher when label 1 is likelier. Null
    and empty texts get 0. A column of that name is replaced."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.restorer.costs, model.shares))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        costs, shares = shared.value
        own = ToxicWords(Restorer(costs), shares)
        for texts in batches:
            yield pd.Series([own.score(text) for text in texts], dtype=float)

    return docs.withColumn(score_col, score(F.col(text_col)))
