"""Restored spellings, and held-out accuracy. Insults here are invented words."""

import random

import numpy as np
import pytest

from lumicat.llm.toxicity import Restorer, fit_toxicity, letter_costs, letter_sequences, toxicity_scores
from tests.llm.rows import ODD_ROWS, frame, prose

INSULTS = ["gorbath", "snivelot", "trogsak"]


@pytest.fixture(scope="module")
def restorer():
    text = " ".join(prose(i) for i in range(80)) + (" " + " ".join(INSULTS)) * 40
    return Restorer(letter_costs(letter_sequences(text)))


@pytest.mark.parametrize("written, meant", [
    ("g0rb@th", "gorbath"), ("5n1vel0t", "snivelot"), ("g o r b a t h", "gorbath"), ("t.r.o.g.s.a.k", "trogsak"),
    ("gorbaaaath!!", "gorbath"), ("sniv-elot", "snivelot"), ("tr*gs@k,", "trogsak"), ("(gorbath)", "gorbath")])
def test_hidden_words_are_restored(restorer, written, meant):
    assert restorer.words(f"di {written} nopu") == ["di", meant, "nopu"]


def test_plain_words_stay(restorer):
    assert restorer.words("über naïve 2024 a b, 12:30 (x)") == ["über", "naïve", "a", "b", "x"]


def test_decoding_finds_the_cheapest_path(restorer):
    def cost(text):
        at, total = 0, 0.0
        for c in text + " ":
            s = ord(c) - 96 if c != " " else 0
            total += restorer.costs[at * 28 + s] if s or at else 0
            at = (at * 28 + s) % 28**3 if s else 0
        return total

    lattice = [[("g", 0.0)], [("o", 1.0), ("", 4.0), (" ", 1.0)], [("r", 0.0)], [("i", 1.0), ("l", 1.0)], [("ba", 0.0), ("b", 0.5)]]
    paths = [("", 0.0)]
    for readings in lattice:
        paths = [(text + more, spent + extra) for text, spent in paths for more, extra in readings]
    best = min(paths, key=lambda p: cost(p[0]) + p[1])[0]
    assert restorer._decode(lattice).strip() == best


def hidden(word, rng):
    return rng.choice([word, word + "en", word.replace("o", "0"), " ".join(word), word.replace("a", "aaaa")])


def test_held_out_texts_copies_and_odd_rows(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = prose(i, 40).split(" ")
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), hidden(rng.choice(INSULTS), rng))
        rows.append((i, " ".join(words)))
    # One toxic text with many copies must not make its other words toxic.
    rows += [(1000 + i, prose(7777, 40) + " gorbath") for i in range(100)] + [(2000, prose(7777, 40))]
    labels = [(i, int(i % 3 == 0)) for i in range(450)] + [(1000 + i, 1) for i in range(100)] + [(None, 1), (3, None)]
    model = fit_toxicity(frame(spark, rows), frame(spark, labels, "doc_id long, toxic int"))
    scored = {r.doc_id: r.score for r in toxicity_scores(frame(spark, rows), model).collect()}
    assert np.mean([(scored[i] >= 0.7) == (i % 3 == 0) for i in range(450, 600)]) > 0.97
    assert scored[2000] < 0.7 and all(0 <= s <= 1 for s in scored.values())
    odd = toxicity_scores(frame(spark, ODD_ROWS), model).collect()
    assert len(odd) == len(ODD_ROWS) and {r.score for r in odd} == {0.0}


def test_no_labels_and_no_rows(spark):
    model = fit_toxicity(frame(spark, ODD_ROWS), frame(spark, [], "doc_id long, toxic int"))
    assert {r.score for r in toxicity_scores(frame(spark, ODD_ROWS), model).collect()} == {0.0}
    assert fit_toxicity(frame(spark, ODD_ROWS[:0]), frame(spark, [(1, 1)], "doc_id long, toxic int")).shares == {}
