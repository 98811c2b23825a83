"""Queries over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lumicat.llm.common import read_table
from lumicat.llm.exact_dedup import exact_duplicates
from lumicat.llm.language_id import fit_languages, predict_languages
from lumicat.llm.line_templates import drop_recurring_lines
from lumicat.llm.near_vectors import near_duplicate_vectors
from lumicat.llm.packing import pack_documents
from lumicat.llm.phrases import collocations
from lumicat.llm.quality import fit_quality, id_remainder, quality_scores
from lumicat.llm.simhash import simhash_groups
from lumicat.llm.source_mixing import mix_sources
from lumicat.llm.toxicity import fit_toxicity, toxicity_scores


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have identical texts, and which of them stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def simhash_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ
    in at most four bits."""
    return simhash_groups(read_table(spark, folder, "documents"), shingle=4, radius=4)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of all sources."""
    return mix_sources(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), byte_tokenizer())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. A fifth of the ids is held out from
    learning, so that accuracy can be measured on it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.filter(id_remainder(F.col("doc_id"), 5) != 0))
    return quality_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A quarter of the ids is held out from
    learning, so that accuracy can be measured on it."""
    docs = read_table(spark, folder, "documents")
    remainder = id_remainder(F.col("doc_id"), 4)
    return predict_languages(docs.select("doc_id", "text"), fit_languages(docs.filter(remainder != 2))).select(
        "doc_id", (remainder == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label that nearly coincide, and which one stays."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines whose template recurs, and those lines."""
    return drop_recurring_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most fixed phrases of two or three words in each language."""
    return collocations(read_table(spark, folder, "documents"), least=10, top=2000)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document. A third of the ids is held out from
    learning, so that accuracy can be measured on it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    remainder = id_remainder(F.col("doc_id"), 3)
    model = fit_toxicity(docs, labels.filter(remainder != 1))
    return toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
