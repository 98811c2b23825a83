"""Near-duplicate vectors by NN-descent.

Each vector keeps a short list of its nearest neighbours. Random hyperplanes
give the first lists; then the neighbours of every vector are compared with each
other, and lists are improved until few change. An audit compares a small
sample with all vectors and asks for further rounds while recall is too low.
A list full of links is saturated: it is enlarged to the vector's whole linked
group, which is compared part by part, and only counts are kept. Links that lead
out of such a group are looked for among vectors of other groups only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from lumicat.llm.common import part_pairs, written
from lumicat.llm.components import connected_components
from lumicat.llm.simhash import sorted_groups

#: Vectors compared with each other at once.
GROUP = 256
AUDITED = 512


def unit_rows(vectors: list[bytes]) -> np.ndarray:
    """Unit vectors in double precision, one row each."""
    rows = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_groups(members: DataFrame, neighbours: int) -> DataFrame:
    """Compare the vectors of each ``place`` with each other and return pairs
    ``(a, b, cosine)``: for every member its nearest, where they are nearer
    than ``worst``, the last of its present list. A crowded place is split.
    Members of equal ``root``, if there is such a column, are not compared."""
    crowded = members.groupBy("place").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > GROUP)
    dealt = members.join(crowded, "place", "left").withColumn("slot", F.coalesce(
        F.pmod(F.xxhash64("node", "place"), F.ceil(F.col("n") / GROUP)), F.lit(0)).cast("int")).drop("n")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in sorted_groups(batches, ["place", "slot"]):
            for at in range(0, len(whole), 2 * GROUP):
                group = whole.iloc[at:at + 2 * GROUP].drop_duplicates("node")
                if len(group) < 2:
                    continue
                node, rows = group["node"].to_numpy(), unit_rows(group["vector"].tolist())
                cosine = rows @ rows.T
                np.fill_diagonal(cosine, -2)
                if "root" in group:
                    root = group["root"].to_numpy()
                    cosine[root[:, None] == root] = -2
                k = min(neighbours, len(node) - 1)
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                found = np.take_along_axis(cosine, near, axis=1)
                better = found > group["worst"].to_numpy()[:, None]
                if better.any():
                    yield pd.DataFrame({"a": np.repeat(node, better.sum(axis=1)), "b": node[near[better]],
                                        "cosine": found[better]})

    return dealt.repartition("place", "slot").sortWithinPartitions("place", "slot").mapInPandas(
        compare, "a long, b long, cosine double")


def nearest_lists(pairs: DataFrame, neighbours: int) -> DataFrame:
    """The nearest ``neighbours`` of each ``a``."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn(
        "nth", F.row_number().over(order)).filter(F.col("nth") <= neighbours)


def plane_places(nodes: DataFrame, planes: int, trees: int, seed: int) -> DataFrame:
    """Members of ``trees`` random cuts of each space into ``2 ** planes`` cells."""
    @F.pandas_udf("array<long>")
    def cells(vectors: pd.Series) -> pd.Series:
        def sides(vector: bytes) -> np.ndarray:
            row = np.frombuffer(vector, "<f8")
            if len(row) not in normals:
                normals[len(row)] = np.random.default_rng(seed).standard_normal((trees, planes, len(row)))
            return ((normals[len(row)] @ row > 0) << np.arange(planes)).sum(axis=1).astype(np.int64)
        normals: dict[int, np.ndarray] = {}
        return vectors.map(sides)

    return nodes.select("node", "vector", "space", F.posexplode(cells("vector")).alias("tree", "cell")).select(
        "node", "vector", F.xxhash64("space", "tree", "cell").alias("place"), F.lit(-2.0).alias("worst"))


def neighbour_places(nodes: DataFrame, lists: DataFrame, neighbours: int) -> DataFrame:
    """Members of one place per vector: itself, its neighbours, and the vectors
    that have it as a neighbour."""
    worst = lists.filter(F.col("nth") == neighbours).select(F.col("a").alias("node"), F.col("cosine").alias("worst"))
    around = lists.select(F.col("a").alias("place"), F.col("b").alias("node")).unionByName(
        lists.select(F.col("b").alias("place"), F.col("a").alias("node"))).unionByName(
        lists.select(F.col("a").alias("place"), F.col("a").alias("node"))).distinct()
    known = nodes.select("node", "vector").join(worst, "node", "left").fillna(-2.0, ["worst"])
    return around.join(written(known, "known"), "node")


def linked_groups(nodes: DataFrame, lists: DataFrame, threshold: float, neighbours: int, planes: int, trees: int,
                  seed: int) -> DataFrame:
    """``(node, root)`` of all linked vectors. Those whose lists are full of links
    are compared across groups until no two groups are linked any more."""
    links = lists.filter(F.col("cosine") >= threshold).select("a", "b")
    full = written(nodes.join(lists.filter((F.col("nth") == neighbours) & (F.col("cosine") >= threshold)).select(
        F.col("a").alias("node")), "node"), "full")
    while True:
        roots = written(connected_components(links), "roots")
        members = plane_places(full, planes, trees, seed).withColumn("worst", F.lit(threshold - 1e-9)).join(roots, "node")
        across = written(compare_groups(members, neighbours).filter(F.col("cosine") >= threshold).select("a", "b"), "across")
        if across.isEmpty():
            return roots
        links, seed = links.unionByName(across), seed + 1


def link_counts(nodes: DataFrame, roots: DataFrame, threshold: float, part_rows: int) -> DataFrame:
    """``(node, links)``: vectors of its group that each node is linked with."""
    grouped = nodes.join(roots, "node").select("root", "space", "node", "vector", "copies")
    key = ["root", "first", "second"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in sorted_groups(batches, key):
            part, first, second = unit["part"].to_numpy(), unit["first"].iloc[0], unit["second"].iloc[0]
            left, right = unit[part == first], unit[part == second]
            for i in range(0, len(left), 1024):
                a = left.iloc[i:i + 1024]
                for j in range(0, len(right), 1024):
                    b = right.iloc[j:j + 1024]
                    near = unit_rows(a["vector"].tolist()) @ unit_rows(b["vector"].tolist()).T >= threshold
                    near &= a["node"].to_numpy()[:, None] != b["node"].to_numpy()[None, :]
                    yield pd.DataFrame({"node": a["node"].to_numpy(), "links": near @ b["copies"].to_numpy()})
                    if first != second:
                        yield pd.DataFrame({"node": b["node"].to_numpy(), "links": a["copies"].to_numpy() @ near})

    units = part_pairs(grouped, ["root"], "node", part_rows)
    return units.repartition(*key).sortWithinPartitions(*key).mapInPandas(
        count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def audit(nodes: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of a vector's links that ``links`` has, on average over those of
    ``AUDITED`` vectors that have any, found by comparing these with all vectors."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit("audit")), "node").limit(AUDITED).select(
        "node", "space", "vector", "copies").collect()
    spaces: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for space in {r.space for r in sample}:
        rows = [r for r in sample if r.space == space]
        spaces[space] = np.array([r.node for r in rows]), unit_rows([bytes(r.vector) for r in rows])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, group in batch.groupby("space"):
                if space in spaces:
                    ids, rows = spaces[space]
                    near = rows @ unit_rows(group["vector"].tolist()).T >= threshold
                    near &= ids[:, None] != group["node"].to_numpy()[None, :]
                    yield pd.DataFrame({"node": ids, "true": near @ group["copies"].to_numpy()})

    true = nodes.select("node", "space", "vector", "copies").mapInPandas(compare, "node long, true long").groupBy(
        "node").agg(F.sum("true").alias("true"))
    found = true.filter(F.col("true") > 0).join(links, "node", "left").agg(
        F.avg(F.coalesce("links", F.lit(0)) / F.col("true")).alias("recall")).first()
    return 1.0 if found.recall is None else found.recall


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.98, neighbours: int = 8, trees: int = 8,
                           least_recall: float = 0.995, most_rounds: int = 5, part_rows: int = 4096) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links lead to, itself
    included) and ``kept`` (whether it is that one). Vectors that are null,
    empty, zero or hold a null or non-finite component, and those of null label,
    are linked with nothing. Vectors of different length are never compared.
    Equal vectors are handled as one. Other input columns play no part. Raises
    RuntimeError when recall stays below ``least_recall`` for ``most_rounds``.
    """
    values = F.col(vector_col).cast("array<double>")

    @F.pandas_udf("binary")
    def packed(rows: pd.Series) -> pd.Series:
        def pack(row) -> bytes | None:
            row = np.asarray(row if row is not None else [], "<f8")
            return row.tobytes() if np.isfinite(row).all() and row.any() else None
        return rows.map(pack)

    whole = F.when(~F.exists(values, lambda x: x.isNull()) & F.col(label_col).isNotNull(), values)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), packed(whole).alias("vector"))
    rows = written(rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64(
        "label", F.md5("vector")))), "vectors")
    nodes = written(rows.filter(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("vec_id").alias("low"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"),
        F.first(F.xxhash64("label", F.length("vector"))).alias("space")), "nodes")
    planes = max(int(np.ceil(np.log2(max(nodes.count(), 1) / 64))), 1)

    pairs = compare_groups(plane_places(nodes, planes, trees, 0), neighbours)
    lists = written(nearest_lists(pairs, neighbours), "lists")
    before = None
    for done in range(1, most_rounds + 1):
        pairs = compare_groups(neighbour_places(nodes, lists, neighbours), neighbours)
        if done > 1:  # look in new places as well
            pairs = pairs.unionByName(compare_groups(plane_places(nodes, planes, trees, done), neighbours))
        lists = written(nearest_lists(lists.select("a", "b", "cosine").unionByName(pairs), neighbours), "lists")
        roots = linked_groups(nodes, lists, threshold, neighbours, planes, trees, 1000 * done)
        links = written(link_counts(nodes, roots, threshold, part_rows), "link-counts")
        recall, total = audit(nodes, links, threshold), links.agg(F.sum("links")).first()[0]
        if recall >= least_recall and total == before:
            break
        before = total
    if recall < least_recall:
        raise RuntimeError(f"only {recall:.1%} of the links were found in {most_rounds} rounds")

    groups = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = groups.groupBy("root").agg(F.min("low").alias("component_id"))
    found = written(groups.join(lowest, "root").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "found")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
