"""Runs against trying every stretch and period."""

import hashlib
import random

import pytest

from lumicat.llm.repetition import collapse_repetition, repetition_digest, runs_of, without_repeats
from tests.llm.rows import ODD_ROWS, frame, prose


def tried(words, least_words, least_periods):
    """Every maximal stretch of every period, the smallest period of each."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                length = end - start
                if length >= max(least_words, least_periods * period):
                    found.setdefault((start, length), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefgh"])
def test_equals_trying_every_period(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = [rng.choice(letters) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            unit = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 9)[:rng.randrange(9 * len(unit))]
        for least_words, least_periods in ((24, 3), (6, 2), (1, 3)):
            assert runs_of(words, least_words, least_periods) == tried(words, least_words, least_periods)


def test_long_texts_of_one_word_and_of_one_long_period():
    assert runs_of(["w"] * 200_000) == [(0, 200_000, 1)]
    unit = [str(i) for i in range(7000)]
    assert runs_of(["x"] + unit * 8 + ["y"]) == [(1, 56_000, 7000)]


def test_first_period_stays():
    words = "x a b a b a b y".split()
    assert without_repeats(words, runs_of(words, 6, 3)) == "x a b y".split()


def test_odd_rows(spark):
    rows = {r.doc_id if r.doc_id != 5 else None: r.repetition for r in collapse_repetition(frame(spark, ODD_ROWS)).collect()}
    assert [tuple(r) for r in rows[8].runs] == [(0, 30_000, 1)] and rows[8].collapsed == "word"
    assert rows[1].runs == [] and rows[1].collapsed == "" and rows[10].collapsed == "A B C D"


def test_digest_names_the_most_repeated_run(spark):
    text = " ".join(["p q r"] * 8 + ["z"] + ["s t"] * 12 + ["u v"] * 12)
    got = {r.doc_id: r for r in repetition_digest(frame(spark, [(1, text), (2, prose(1)), (3, None)])).collect()}
    runs = "0,24,3\n25,24,2\n49,24,2\n"
    kept = "p q r z s t u v"
    assert tuple(got[1])[1:6] == (3, 25, 24, 2, 12_000)
    assert got[1].runs_sha256 == hashlib.sha256(runs.encode()).hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None) and got[3].runs_sha256 == hashlib.sha256(b"").hexdigest()
