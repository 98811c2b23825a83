"""Drop lines whose template recurs across documents.

Lines are parsed by a log-template tree of fixed depth: the first level is the
number of tokens, the second the leading tokens, and the further levels are
equal blocks of the remaining tokens. Tokens with a digit are variable fields.
At each level a line follows the branch of its own tokens; on one of the lower
levels it may take the wildcard branch instead, which generalises a field made
of words. Every leaf is a template. A line reaches a few leaves only, so
templates are counted by grouping, in any order, and no leaf is ever gathered.

Documents that are copies of each other share all their lines. To leave those
to deduplication of whole documents, a template must also come from enough
different surroundings: the lines of a document that are its own. Lines of an
edited copy look like its own, but most of their phrases are found in the other
copies too, so such documents do not count, nor do those with hardly any line of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from lumicat.llm.common import written, written_alone
from lumicat.llm.phrases import Proposal, propose
from lumicat.session import ship_package

BLOCKS = 3
LEADING = 2
#: Shorter lines are matched whole: one field would be too much of them.
FEWEST_FOR_WILDCARD = 8
#: Words of the phrases by which a document's own lines are compared with other
#: documents, and the share of them that may be found in many.
PHRASE_WORDS = 5
MOST_SHARED = 0.25
#: Of a copy, fewer lines than this share are its own.
LEAST_OWN = 0.2
_BYTES_AT_ONCE = 1 << 20
#: Bits for each recurring template; a text has many that could be mistaken for one.
_BITS_EACH = 64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def parse_lines(lines: pa.Array, with_phrases: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line, the hash of its own path through the tree, those with one
    block generalised, and two of its phrases, the smallest and the largest hash.
    Zero stands for none, also where phrases are not asked for."""
    split = pc.ascii_split_whitespace(lines)
    tokens = split.flatten().dictionary_encode()
    words = tokens.dictionary.cast(pa.binary())
    value = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64, len(words))
    value[pc.match_substring_regex(words, "[0-9]").to_numpy(zero_copy_only=False)] = 1
    ids = tokens.indices.to_numpy()
    real = (pc.binary_length(words).to_numpy() > 0)[ids]
    line = np.repeat(np.arange(len(lines)), pc.list_value_length(split).to_numpy())[real]
    token, n = value[ids[real]], np.bincount(line, minlength=len(lines))
    start = np.cumsum(n) - n
    place = np.arange(len(token)) - start[line]

    # A stretch of a line is the sum of its tokens, each times a factor of its place.
    factor = _mix(np.arange(1, n.max(initial=0) + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.append(np.uint64(0), np.cumsum(token * factor[place]))
    whole = sums[start + n] - sums[start] + _mix(n.astype(np.uint64))
    own = np.where(n > 0, _mix(whole), np.uint64(0))
    general = np.zeros((len(lines), BLOCKS), np.uint64)
    step = np.maximum(-((LEADING - n) // BLOCKS), 0)
    for i in range(BLOCKS):
        low, high = (start + np.minimum(LEADING + k * step, n) for k in (i, i + 1))
        general[:, i] = np.where(n >= FEWEST_FOR_WILDCARD, _mix(whole - (sums[high] - sums[low]) + np.uint64(i + 1)), 0)

    phrases = np.zeros((len(lines), 2), np.uint64)
    if not with_phrases:
        return own, general, phrases
    at = np.flatnonzero(place <= (n - PHRASE_WORDS)[line])
    if len(at):
        hashes = np.zeros(len(token) - PHRASE_WORDS + 1, np.uint64)
        for i in range(PHRASE_WORDS):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + token[i:i + len(hashes)]
        hashes = _mix(hashes[at])
        first = np.flatnonzero(np.diff(line[at], prepend=-1))
        phrases[line[at[first]]] = np.stack([np.minimum.reduceat(hashes, first), np.maximum.reduceat(hashes, first)], 1)
    return own, general, phrases


def line_templates(line: Column) -> Column:
    """Hashes of the template leaves that a line reaches: first its own path,
    then those with one block generalised. Blank lines reach none."""
    ship_package()

    @F.pandas_udf("array<long>")
    def leaves(lines: pd.Series) -> pd.Series:
        own, general, _ = parse_lines(pa.array(lines.fillna(""), pa.string()), with_phrases=False)
        return pd.Series([row[row != 0] for row in np.column_stack([own, general]).view(np.int64)], dtype=object)
    return leaves(line)


def _parsed(batches: Iterator[pa.RecordBatch], with_phrases: bool = True) -> Iterator[pa.RecordBatch]:
    """``parse_lines`` for the texts of rows ``(row, text)``, a few at a time."""
    for batch in batches:
        texts = pc.fill_null(batch["text"], "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            lines = pc.split_pattern(texts[a:b], "\n")
            ends = np.append(0, np.cumsum(pc.list_value_length(lines).to_numpy()))
            yield pa.RecordBatch.from_arrays([batch["row"][a:b], *(
                pa.ListArray.from_arrays(pa.array(ends * (found.size // max(len(found), 1)), pa.int32()),
                                         pa.array(found.reshape(-1).view(np.int64)))
                for found in parse_lines(lines.flatten(), with_phrases))], ["row", "own", "general", "phrases"])


def _matching(frequent: Proposal, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(row, line, leaf)`` for the leaves that may be frequent."""
    for batch in batches:
        for name, each in (("own", 1), ("general", BLOCKS)):
            leaves, n = batch[name].flatten().to_numpy(), pc.list_value_length(batch[name]).to_numpy()
            at = np.flatnonzero(frequent.holds(leaves.view(np.uint64)) & (leaves != 0))
            row = np.repeat(np.arange(len(n)), n)[at]
            yield pa.RecordBatch.from_arrays([
                batch["row"].take(pa.array(row)), pa.array((at - (np.cumsum(n) - n)[row]) // each, pa.int32()),
                pa.array(leaves[at])], ["row", "line", "leaf"])


def _surroundings(own: pd.Series, phrases: pd.Series, shared: pd.Series) -> pd.DataFrame:
    """One hash for all lines that only this document has, and their phrases. Null
    where there are hardly any."""
    def of(lines: np.ndarray, phrases: np.ndarray, shared: np.ndarray) -> tuple[int | None, np.ndarray | None]:
        kept = lines != 0
        kept[shared] = False
        n = int(kept.sum())
        if not n or n < LEAST_OWN * (n + len(shared)):
            return None, None
        found = np.unique(phrases.reshape(-1, 2)[kept])
        return xxhash.xxh3_64_intdigest(lines[kept].tobytes()) - (1 << 63), found[found != 0]
    rows = [of(*row) for row in zip(own, phrases, shared)]
    return pd.DataFrame({"near": pd.array([near for near, _ in rows], "Int64"), "phrases": [found for _, found in rows]})


def _broadcast_matching(held: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _matching(held.value, batches)


def _held_lines(held: Broadcast, texts: pa.Array) -> pa.Array:
    """The numbers of each text's lines with a template that ``held`` holds."""
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(len(texts))), texts], ["row", "text"])
    found = [h["row"].to_numpy() << 32 | h["line"].to_numpy() for h in _matching(held.value, _parsed([batch], with_phrases=False))]
    lines = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    ends = np.searchsorted(lines, np.arange(len(texts) + 1) << 32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lines & 0xFFFFFFFF, pa.int32()))


def parsed_lines(texts: DataFrame) -> DataFrame:
    """The hashes of ``parse_lines`` for texts ``(row, text)``."""
    return texts.mapInArrow(lambda batches: _parsed(batches), "row long, own array<long>, general array<long>, phrases array<long>")


def recurring_templates(parsed: DataFrame, least_documents: int) -> DataFrame:
    """Each ``leaf`` that is found in ``least_documents`` different surroundings."""
    frequent = written(
        parsed.select(F.explode(F.array_distinct(F.concat("own", "general"))).alias("leaf")).filter("leaf <> 0").groupBy(
            "leaf").agg(F.count(F.lit(1)).alias("documents")).filter(F.col("documents") >= least_documents).select("leaf"),
        "frequent")
    bits = parsed.sparkSession.sparkContext.broadcast(propose(frequent.select(F.col("leaf").alias("hash"))))
    # Only the numbers of the shared lines go on from here.
    shared = written(parsed.select("row", "own", "general").mapInArrow(
        partial(_broadcast_matching, bits), "row long, line int, leaf long").join(frequent, "leaf"), "shared-lines")
    per_row = shared.groupBy("row").agg(F.collect_set("line").alias("lines"))
    surroundings = F.pandas_udf(_surroundings, "near long, phrases array<long>")
    near = written(parsed.select("row", "own", "phrases").join(per_row, "row").select(
        "row", surroundings("own", "phrases", "lines").alias("s")).select("row", "s.*").filter("near IS NOT NULL"),
        "surroundings")
    each = near.select("row", F.explode("phrases").alias("phrase"))
    common = each.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_documents)
    copies = each.join(common, "phrase").groupBy("row").agg(F.count(F.lit(1)).alias("common")).join(near, "row").filter(
        F.col("common") > MOST_SHARED * F.size("phrases")).select("row")
    return shared.select("row", "leaf").join(near.join(copies, "row", "left_anti").select("row", "near"), "row").select(
        "leaf", "near").distinct().groupBy("leaf").agg(F.count(F.lit(1)).alias("variety")).filter(
        F.col("variety") >= least_documents).select("leaf")


def drop_recurring_lines(docs: DataFrame, text_col: str = "text", least_documents: int = 10) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text_col``.

    A template recurs when it is found in at least ``least_documents`` different
    surroundings, however many copies of a document have it too. All other columns, rows
    and lines stay as they are; a text may become empty. A null text stays
    null. Lines end at ``\\n``. ``dropped_lines``, an array of the lines taken
    out, is added; a column of that name is replaced.
    """
    kept = [c for c in docs.columns if c != "dropped_lines"]
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("all")), "lines-in")
    parsed = parsed_lines(rows.select("row", F.col("all").getField(text_col).alias("text")))
    held = None

    def mistaken() -> DataFrame:
        """Texts in which the bits hold a template that does not recur, and the lines
        that do go from them."""
        nonlocal held
        lines = written(parsed, "parsed-lines")
        recurring = written(recurring_templates(lines, least_documents), "recurring")
        held = docs.sparkSession.sparkContext.broadcast(
            propose(recurring.select(F.col("leaf").alias("hash")), bits_each=_BITS_EACH))
        hits = lines.select("row", "own", "general").mapInArrow(partial(_broadcast_matching, held), "row long, line int, leaf long")
        return hits.join(recurring.withColumn("recurs", F.lit(True)), "leaf", "left").groupBy("row").agg(
            F.count_if(F.col("recurs").isNull()).alias("mistakes"),
            F.collect_set(F.when(F.col("recurs"), F.col("line"))).alias("gone")).filter("mistakes > 0").select("row", "gone")

    # Templates held as bits tell which lines go where the text is, so only texts with
    # a mistaken template are joined.
    exact = written_alone(mistaken, "mistaken")

    @F.arrow_udf("array<int>")
    def found_lines(texts: pa.Array) -> pa.Array:
        return _held_lines(held, texts)

    wanted, others = _split(rows, exact)
    both = wanted.join(exact, "row", "left").select("all", "gone").unionByName(others.select("all"), True)
    found = both.withColumn("gone", F.coalesce("gone", found_lines(F.col("all").getField(text_col))))
    lines = F.split(F.col("all").getField(text_col), "\n")
    text = F.when(F.size("gone") == 0, F.col("all").getField(text_col)).otherwise(
        F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("gone", i)), "\n"))
    dropped = F.when(F.size("gone") == 0, F.array().cast("array<string>")).otherwise(
        F.filter(lines, lambda x, i: F.array_contains("gone", i)))
    return found.select(*[text.alias(c) if c == text_col else F.col("all").getField(c).alias(c) for c in kept],
                        dropped.alias("dropped_lines"))


def _split(rows: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two: those whose ``row`` may be among ``wanted``, and the others,
    whose texts then need no shuffle. A bit array of bounded size tells them apart;
    it may take others for wanted, never the other way round."""
    shared = rows.sparkSession.sparkContext.broadcast(propose(wanted.select(F.xxhash64("row").alias("hash"))))

    @F.pandas_udf("boolean")
    def maybe(hashes: pd.Series) -> pd.Series:
        return pd.Series(shared.value.holds(hashes.to_numpy().view(np.uint64)))

    found = rows.withColumn("maybe", maybe(F.xxhash64("row")))
    return found.filter("maybe").drop("maybe"), found.filter("NOT maybe").drop("maybe")
