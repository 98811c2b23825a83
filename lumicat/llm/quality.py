"""Text quality by nearest-neighbour voting over latent-semantic vectors.

A bounded sample of labelled texts is turned into term weights (pairs of
bytes and repeated words) and reduced to a few latent dimensions. The sample's
vectors are small enough to broadcast. Every document is then compared with all
of them, block by block, and its nearest neighbours vote with their labels,
weighted by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Byte pairs, then words equal to the one before, then words seen before.
_PAIRS = 1 << 16
_TERMS = _PAIRS + 2
_BYTES_AT_ONCE = 1 << 20


def term_counts(text: str | None) -> np.ndarray:
    """How often each term occurs in the whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.zeros(_TERMS, np.int64)
    for at in range(0, len(raw) - 1, _BYTES_AT_ONCE):
        part = np.frombuffer(raw[at:at + _BYTES_AT_ONCE + 1], np.uint8).astype(np.int32)
        counts[:_PAIRS] += np.bincount(part[:-1] << 8 | part[1:], minlength=_PAIRS)
    words = raw.split()
    counts[_PAIRS] = sum(map(eq, words, words[1:]))
    counts[_PAIRS + 1] = len(words) - len(set(words))
    return counts


@dataclass
class LatentVotes:
    """Labelled latent vectors and what is needed to place a text among them."""

    terms: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, found: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int,
            neighbours: int) -> LatentVotes:
        """Learn from the terms of each text with their counts, and one 0/1
        label per text. Terms that only one text has are left out."""
        seen = np.zeros(_TERMS, np.int64)
        for terms, _ in found:
            seen[terms] += 1
        terms = np.flatnonzero(seen >= 2)
        counts = np.zeros((len(found), len(terms)), np.float32)
        for row, (own, n) in zip(counts, found):
            shared = seen[own] >= 2
            row[np.searchsorted(terms, own[shared])] = n[shared]
        weight = np.log((1 + len(counts)) / (1 + seen[terms])) + 0.1
        weighted = _unit(np.log1p(counts) * weight.astype(np.float32))
        _, axes = np.linalg.eigh((weighted.T @ weighted).astype(float))
        projection = weight[:, None] * axes[:, ::-1][:, :dimensions]
        model = cls(terms, projection, np.zeros((0, projection.shape[1])), labels.astype(float), neighbours)
        model.vectors = model.place(counts)
        return model

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit latent vectors of rows that hold the counts of ``terms``."""
        return _unit(np.log1p(counts) @ self.projection)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Label 1's share of the votes for each text. A text near nothing
        gets the share of label 1 in the sample, or 0.5 without a sample."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosine = self.place(np.array([term_counts(t)[self.terms] for t in texts])) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(cosine, near, axis=1), 0, 1) ** 8
        total = votes.sum(axis=1)
        share = (votes * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 1e-12, share, self.labels.mean()), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def id_remainder(id_col: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``; null stays null."""
    return F.crc32(id_col.cast("string").cast("binary")) % modulus


def label_sample(labels: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """``(id, label)`` of up to ``per_label`` rows of label 0 and as many of
    label 1, lowest hash first. No task hands on more rows than that."""
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("id IS NOT NULL")
    bad, good = (rows.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_label) for label in (0, 1))
    return bad.unionByName(good)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_per_label: int = 1500, dimensions: int = 32,
                neighbours: int = 15) -> LatentVotes:
    """Learn from at most ``sample_per_label`` texts of label 0 and as many of
    label 1, picked by a hash of the id. Only their term counts are gathered."""
    picked = label_sample(labels, id_col, label_col, sample_per_label)

    @F.pandas_udf("binary")
    def sparse(texts: pd.Series) -> pd.Series:
        def pack(text: str | None) -> bytes:
            counts = term_counts(text)
            at = np.flatnonzero(counts)
            return np.stack([at, counts[at]]).astype("<i8").tobytes()
        return texts.map(pack)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The sample has at most 2 * sample_per_label ids.
    rows = texts.join(F.broadcast(picked), "id").select("id", "label", sparse("text").alias("terms")).collect()
    rows.sort(key=lambda r: (r.id, r.label, bytes(r.terms)))
    found = [tuple(np.frombuffer(r.terms, "<i8").reshape(2, -1)) for r in rows]
    return LatentVotes.fit(found, np.array([r.label for r in rows]), dimensions, neighbours)


def quality_scores(docs: DataFrame, model: LatentVotes, text_col: str = "text", score_col: str = "score",
                   block: int = 256) -> DataFrame:
    """``docs`` with ``score_col``: 0 to 1, higher when label 1 is likelier.
    Null text counts as empty text. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.scores(texts.iloc[i:i + block].tolist()) for i in range(0, len(texts), block)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score_col, score(F.col(text_col)))
