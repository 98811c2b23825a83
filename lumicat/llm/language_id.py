"""Language identification by cross-parsing entropy.

A text is cut into the longest phrases that occur in a language's training
text; the better the language fits, the fewer phrases are needed. A suffix
automaton per language follows all substrings of its training text. Its
transitions are laid out as one table, so that numpy advances thousands of
text pieces through all automata at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: A phrase never crosses the border of a piece of this many characters.
PIECE = 1024
#: Pieces that advance together.
_PIECES_AT_ONCE = 4096
UNKNOWN = "und"
#: Places of a long training text from which characters are taken.
PLACES = 5


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")


@dataclass
class CrossParser:
    """The automata of all languages. Symbol 0 is anything but a letter, 1 a
    letter the training texts lack, and the last one fills up short pieces."""

    languages: list[str]
    alphabet: np.ndarray
    table: np.ndarray
    starts: np.ndarray
    cost: np.ndarray
    width: int

    @classmethod
    def fit(cls, training: dict[str, str], most_letters: int = 250) -> CrossParser:
        """Learn from one text per language."""
        languages = sorted(training)
        letters = Counter(c for t in training.values() for c in t.lower() if c.isalpha())
        alphabet = np.zeros(0x110000, np.uint8)
        for at in range(0, len(alphabet), 1 << 16):
            alphabet[at:at + (1 << 16)] = [chr(c).isalpha() for c in range(at, at + (1 << 16))]
        known = [c for c, _ in letters.most_common(most_letters)]
        alphabet[[ord(c) for c in known]] = np.arange(2, len(known) + 2)
        width, tables, starts, cost, base = len(known) + 3, [], [], [], 0
        for language in languages:
            moves = suffix_automaton(alphabet[_points(training[language])].tolist())
            table = np.full((len(moves), width), -1, np.int64)
            for state, to in enumerate(moves):
                table[state, list(to)] = list(to.values())
            # Without a transition a new phrase starts, which the lowest bit notes.
            root = np.where(table[0] < 0, 0, table[0])
            table = np.where(table < 0, (root + base) * width * 2 + 1, (table + base) * width * 2)
            table[:, -1] = base * width * 2
            tables.append(table)
            starts.append(base * width)
            cost.append(np.log2(max(len(training[language]), 2)))
            base += len(moves)
        flat = np.concatenate(tables).ravel() if tables else np.zeros(0)
        return cls(languages, alphabet, flat.astype(np.int32 if flat.size < 2**30 else np.int64),
                   np.array(starts, np.int64), np.array(cost), width)

    def phrases(self, pieces: np.ndarray) -> np.ndarray:
        """Phrases of each piece (a column of symbols) in each language."""
        state = np.repeat(self.starts[:, None], pieces.shape[1], axis=1)
        count = np.ones(state.shape, np.int64)
        for symbols in pieces:
            move = self.table[state + symbols]
            count += move & 1
            state = move >> 1
        return count

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language that needs the fewest phrases, each counted at the
        logarithm of its training length, and by what share it beats the next
        one. Ties go to the first name."""
        total = np.zeros((len(self.languages), len(texts)))
        lettered = np.zeros(len(texts), bool)
        waiting: list[np.ndarray] = []
        owners: list[int] = []

        def parse() -> None:
            pieces = np.full((len(waiting), max(map(len, waiting))), self.width - 1, np.int64)
            for row, symbols in zip(pieces, waiting):
                row[:len(symbols)] = symbols
            np.add.at(total.T, owners, self.phrases(pieces.T.copy()).T)
            waiting.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), PIECE):
                symbols = self.alphabet[_points(text[at:at + PIECE])]
                if symbols.any():
                    lettered[i] = True
                    waiting.append(symbols)
                    owners.append(i)
                if len(waiting) == _PIECES_AT_ONCE:
                    parse()
        if waiting and self.languages:
            parse()
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        total *= self.cost[:, None]
        best, ranked = total.argmin(axis=0), np.sort(total, axis=0)
        margin = 1 - ranked[0] / np.maximum(ranked[1], 1e-12) if len(ranked) > 1 else np.ones(len(texts))
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                np.where(lettered, np.clip(margin, 0, 1), 0.0))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  sample_texts: int = 40, sample_chars: int = 30_000) -> CrossParser:
    """Learn each language of ``lang_col`` from at most ``sample_texts`` texts
    picked by a hash of the id, and at most ``sample_chars`` characters in all,
    taken evenly from each. A longer text gives ``PLACES`` pieces, picked by the
    same hash and spread over all of it, so that a common header is not all
    that is learned."""
    share = sample_chars // sample_texts
    text, piece = F.col(text_col), max(share // PLACES, 1)
    part = F.length(text) / PLACES
    spread = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda i: text.substr(
        (1 + i * part + F.pmod(F.xxhash64(F.col(id_col), i), F.lit(1000)) / 1000 * (part - piece)).cast("int"),
        F.lit(piece))), "\n")
    rows = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col)).alias("order"),
        F.when(F.length(text) <= share, text).otherwise(spread).alias("text"))
    first = Window.partitionBy("lang").orderBy("order", "text")
    sample: dict[str, list] = {}
    for row in rows.withColumn("place", F.row_number().over(first)).filter(
            F.col("place") <= sample_texts).collect():
        sample.setdefault(row.lang, []).append((row.place, row.text))
    return CrossParser.fit({lang: "\n".join(t for _, t in sorted(found)) for lang, found in sample.items()})


def predict_languages(docs: DataFrame, model: CrossParser, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``, a struct of ``lang`` and ``score`` (0 to 1).
    A text that is null or has no letter is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"lang": lang, "score": score})

    return docs.withColumn("language", predict(F.col(text_col)))
