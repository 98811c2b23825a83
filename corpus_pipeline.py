"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that is written as
Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession, functions as F

from lumicat.llm.common import read_table, written, written_alone
from lumicat.llm.line_templates import drop_recurring_lines
from lumicat.llm.packing import pack_documents
from lumicat.llm.quality import fit_quality, quality_scores
from lumicat.llm.queries import byte_tokenizer
from lumicat.llm.simhash import simhash_groups
from lumicat.llm.source_mixing import mix_sources

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null texts are judged
    like empty ones, repeated rows each by themselves."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    score = next(name for i in count() if (name := f"score{i}") not in docs.columns)
    return quality_scores(docs, model, score_col=score).filter(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take recurring lines out of the texts. No row goes, null texts stay null."""
    cleaned = drop_recurring_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Texts that are null, empty
    or blank are near duplicates of each other."""
    rows = _numbered(docs)
    stays = written_alone(lambda: simhash_groups(
        rows.select("row", "all.text"), id_col="row", shingle=4, radius=4).filter("doc_id = component_id").select(
        F.col("doc_id").alias("row")), "stays")
    return rows.join(stays, "row", "left_semi").select("all.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until sources have their shares. Documents
    without words go; a null source is a source of its own."""
    rows = _numbered(docs)
    copies = written_alone(lambda: mix_sources(rows.select("row", "all.text", "all.source"), id_col="row").filter(
        "copies > 0").select(F.col("doc_id").alias("row"), "copies"), "copies")
    return rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("all.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048. ``ids`` holds the tokens
    themselves: lines are gone and documents repeated by now, so ``doc_id`` does not
    lead to the text. A null or empty text is one end token."""
    return pack_documents(docs, byte_tokenizer(), keep_ids=True)


def _numbered(docs: DataFrame) -> DataFrame:
    """Stored rows, in ``all``, with a number each, so that null or repeated ids do
    no harm."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("all")), "numbered")


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_alone(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
