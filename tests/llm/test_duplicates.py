"""Exact duplicates and SimHash groups against brute-force versions."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import xxhash

from lumicat.llm.components import Forest, connected_components
from lumicat.llm.exact_dedup import exact_duplicates
from lumicat.llm.simhash import _tile_links, close_links, fingerprint, simhash_groups
from tests.llm.rows import ODD_ROWS, frame, prose


def reachable(nodes, links):
    """Smallest node that each node can reach."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in root:
                root[x] = start
                todo += near[x]
    return root


def test_exact_duplicates_match_grouping(spark):
    rows = ODD_ROWS + [(100 + i, prose(i % 40)) for i in range(200)]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(-1 if doc is None else doc)
    got = exact_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = defaultdict(int)
    for r in got:
        ids = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(ids), len(ids))
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) == {1}


def test_a_full_filter_changes_nothing(spark):
    rows = [(i, prose(i % 150, 12)) for i in range(300)]
    small = exact_duplicates(frame(spark, rows), max_filter_bytes=1)
    assert sorted(small.collect()) == sorted(exact_duplicates(frame(spark, rows)).collect())


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert exact_duplicates(empty).count() == 0
    assert simhash_groups(empty).count() == 0


def slow_fingerprint(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(len(words) - k, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    rows = list(ODD_ROWS)
    for i in range(60):
        words = prose(i, 200).split(" ")
        rows.append((100 + 10 * i, " ".join(words)))
        for j in range(1, rng.randrange(1, 6)):
            words[rng.randrange(len(words))] = f"changed{j}"
            rows.append((100 + 10 * i + j, " ".join(words)))
    prints = {t: slow_fingerprint(t) for _, t in rows}
    values = sorted(set(prints.values()))
    root = reachable(values, [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4])
    low = {}
    for doc, text in rows:
        if doc is not None:
            low[root[prints[text]]] = min(doc, low.get(root[prints[text]], doc))
    got = simhash_groups(frame(spark, rows)).collect()
    want = [(d, f"{prints[t]:016x}", low.get(root[prints[t]])) for d, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_close_links_connect_what_is_close_in_any_cut(spark):
    rng = np.random.default_rng(5)
    values = np.unique((rng.integers(0, 2**63, 30).astype(np.uint64)[:, None]
                        ^ (np.uint64(1) << rng.integers(0, 64, (30, 40)).astype(np.uint64))).ravel()).view(np.int64)
    unsigned = values.view(np.uint64).tolist()
    near = [(int(a), int(b)) for a, x in zip(values, unsigned) for b, y in zip(values, unsigned)
            if a < b and (x ^ y).bit_count() <= 4]
    want = reachable(values.tolist(), near)
    df = spark.createDataFrame([(int(v),) for v in values], "print long")
    for part_rows in (7, 20_000):
        links = close_links(df, 4, part_rows)
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 64 for a, b in links.collect())
        got = reachable(values.tolist(), links.collect())
        assert got == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 299), (7, 7)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == reachable(nodes, [x for x in links if x[0] != x[1]])


def test_forest_keeps_only_joining_links():
    forest = Forest(6)
    assert len(forest.add(np.array([0, 1, 2, 0]), np.array([1, 2, 0, 0]))) == 2
    assert forest.add(np.array([0]), np.array([2])) == []
    assert len(set(forest.label.tolist())) == 4


def test_fingerprint_of_short_texts():
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0
    assert fingerprint("One two", 4) == xxhash.xxh64_intdigest(b"one two", 42)
    assert _tile_links(np.array([1, 2**40], np.uint64), np.zeros(2), 4) == [(0, 1)]
