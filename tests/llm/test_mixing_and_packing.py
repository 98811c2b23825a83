"""Source mixes against exhaustive search, packing as an exact round trip."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lumicat.llm.packing import Encoder, pack_documents, plan_bins
from lumicat.llm.source_mixing import fill, knapsack, mix_sources, targets
from tests.llm.rows import ODD_ROWS, frame, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_knapsack_finds_the_nearest_sum():
    rng = random.Random(1)
    for _ in range(60):
        lengths = np.array(rng.sample(range(1, 30), 4))
        counts = np.array([rng.randrange(4) for _ in lengths])
        budget = rng.randrange(90)
        sums = {int(np.dot(lengths, pick)) for pick in itertools.product(*[range(c + 1) for c in counts])}
        for found in (knapsack(budget, lengths, counts), fill(budget, lengths, counts)):
            assert (found <= counts).all() and (found >= 0).all()
            assert np.dot(lengths, found) == max(s for s in sums if s <= budget)


def test_fill_meets_large_budgets():
    rng = np.random.default_rng(2)
    lengths = np.unique(rng.integers(1, 9000, 900))
    counts = rng.integers(1, 40, len(lengths))
    whole = int(np.dot(lengths, counts))
    for budget in (whole // 7, whole // 2, whole - 40_000):
        found = fill(budget, lengths, counts)
        assert (found <= counts).all() and (found >= 0).all() and np.dot(lengths, found) == budget


def test_targets_share_the_excess():
    assert targets([100, 10, 1000], [1, 2, 3]) == pytest.approx([270, 30, 810])
    assert targets([0, 6], [1, 2]) == pytest.approx([0, 6])
    assert targets([], []) == []


def test_mix_takes_each_source_near_its_target(spark):
    rng = random.Random(4)
    rows = [(i, prose(i, rng.randrange(1, 90)), rng.choice(["a", "a", "a", "b", None])) for i in range(400)]
    rows += [(d, t, "a") for d, t in ODD_ROWS] + [(900 + i, "same text here", "hot") for i in range(300)]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert sorted(got, key=repr) == sorted(mix_sources(docs.repartition(5)).collect(), key=repr)
    count = lambda t: len((t or "").encode().split())
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((d, count(t)) for d, t, _ in rows)
    words = defaultdict(int)
    for _, text, source in rows:
        words[source] += count(text)
    order = ["a", "b", "hot", None]
    want = dict(zip([words[s] for s in order], targets([words[s] for s in order], [1, 2, 3, 1])))
    taken = defaultdict(int)
    for r in got:
        taken[r.source_size] += r.taken
        assert r.target == pytest.approx(want[r.source_size]) and 0 <= r.taken <= 3 * r["size"]
    for size, target in want.items():
        assert abs(taken[size] - target) <= 3


def fewest_bins(counts, capacity):
    """A lower bound: pieces over half a bin never share one, and what is at
    least ``t`` long doesn't fit beside pieces over ``capacity - t``."""
    best = -(-sum(n * c for n, c in counts.items()) // capacity)
    for t in range(capacity // 2 + 1):
        alone = sum(c for n, c in counts.items() if n > capacity - t)
        halves = {n: c for n, c in counts.items() if capacity // 2 < n <= capacity - t}
        room = sum((capacity - n) * c for n, c in halves.items())
        small = sum(n * c for n, c in counts.items() if t <= n <= capacity // 2)
        best = max(best, alone + sum(halves.values()) + max(0, -(-(small - room) // capacity)))
    return best


@pytest.mark.parametrize("seed", range(6, 12))
def test_bins_hold_every_piece_once(seed):
    rng = random.Random(seed)
    counts = {n: rng.randrange(1, 60) for n in rng.sample(range(1, 101), 50)}
    bins, seen = defaultdict(int), Counter()
    for length, first, end, sequence, each, offset in plan_bins(100, counts):
        for place in range(end - first):
            bins[sequence + place // each] += length
            seen[length, first + place] += 1
    assert set(seen) == {(n, i) for n, c in counts.items() for i in range(c)} and set(seen.values()) == {1}
    assert max(bins.values()) <= 100
    assert len(bins) <= 1.025 * fewest_bins(counts, 100)


def test_cached_words_give_the_tokenizers_ids():
    encoder = Encoder(TOKENIZER)
    texts = [prose(1), "a  b", "a   b c", " x", "x ", "\n\n b", "a \nb", " ", "", "<|endoftext|> hi", "a <|endoftext|>b c<|endoftext|> <|endoftext|>",
             "a   b", "l' d's it 's 12 3", "ü ñ\t\t é"]
    plain = Tokenizer.from_file(TOKENIZER)
    want = [np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    for _ in range(2):
        assert list(encoder.ids(texts)) == want
    assert [ids for text in texts for ids in Encoder(TOKENIZER).ids([text])] == want


def test_long_lists_are_encoded_in_small_parts():
    encoder = Encoder(TOKENIZER)
    found = encoder.ids([f"word{i}" for i in range(300)])
    next(found)
    assert len(encoder.known) <= 64
    assert len(list(found)) == 299 and len(encoder.known) == 300


def test_packed_sequences_give_the_texts_back(spark):
    rows = ODD_ROWS + [(100 + i, prose(i, 5 + 37 * i % 400)) for i in range(120)]
    got = pack_documents(frame(spark, rows), TOKENIZER, capacity=256, keep_ids=True).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None and r.doc_id != 5:
            documents[r.doc_id].append((r.piece, r.start, ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 1
    decode = Tokenizer.from_file(TOKENIZER).decode
    for doc, text in rows:
        if doc in documents:
            parts = sorted(documents[doc], key=lambda p: p[0])
            assert [p[0] for p in parts] == list(range(len(parts)))
            assert [p[1] for p in parts] == np.cumsum([0, *[len(p[2]) for p in parts[:-1]]]).tolist()
            assert all(len(p[2]) == 256 for p in parts[1:])
            ids = np.concatenate([p[2] for p in parts]).tolist()
            assert ids[-1] == 0 and decode(ids[:-1]) == (text or "")


def test_empty_tables(spark):
    assert mix_sources(frame(spark, [], "doc_id long, text string, source string")).count() == 0
    assert pack_documents(frame(spark, []), TOKENIZER).count() == 0
