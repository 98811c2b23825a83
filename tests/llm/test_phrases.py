"""Phrase mining against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumicat.llm.phrases import BlockPhrases, collocations, frequent_phrases, propose
from tests.llm.rows import ODD_ROWS, frame


def plain(rows, least, covered=50, top=2000):
    """All phrases counted, with plain integers."""
    count, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                count.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for (lang, *phrase), a in count.items():
        if len(phrase) == 1 or a < least:
            continue
        if any(100 * b >= covered * a for (other, *longer), b in count.items()
               if other == lang and b >= least and len(longer) > len(phrase)
               and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            l, r = count[(lang, *phrase[:k])], count[(lang, *phrase[k:])]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(ranked)


def texts(seed, docs=60):
    """Made-up texts of few words, so that phrases recur and hold each other."""
    rng = random.Random(seed)
    words = "new york city the The of ünder UNDER a,b x".split()
    return [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\n", "!"]) for _ in range(60))
             + "the grey heron stood " * rng.choice([0, 1]), rng.choice(["en", "de", None])) for i in range(docs)]


@pytest.mark.parametrize("share, least_sampled", [(0.2, 2), (0.02, 1), (0.2, 10**6)])
def test_equals_plain_counting_whatever_the_sample_holds(spark, share, least_sampled):
    rows = texts(1) + [(90, None, "en"), (91, "", None), (92, "only one", "fr")]
    got = collocations(frame(spark, rows, "doc_id long, text string, lang string"), least=10, top=25,
                       sample_share=share, least_sampled=least_sampled)
    assert sorted(map(tuple, got.collect())) == plain(rows, 10, top=25)


def test_no_phrase_is_missed_in_slices_of_a_language(spark):
    rows = [(i, f"w{i % 300} v{i % 300}", "en") for i in range(3000)]
    got = collocations(frame(spark, rows, "doc_id long, text string, lang string"), top=120)
    assert sorted(map(tuple, got.collect())) == plain(rows, 10, top=120)


def test_counts_past_64_bits_stay_exact(spark):
    from lumicat.llm.phrases import _cut
    a, l, r = 3 * 10**12 + 1, 4 * 10**12 + 3, 5 * 10**12 + 7
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(_cut("a", "l", "r", 1).alias("c")).first()
    assert row.c.score == 10**6 * a * a // (l * r)


def test_odd_rows_and_no_rows(spark):
    odd = frame(spark, ODD_ROWS).withColumn("lang", F.lit(None).cast("string"))
    got = {r.phrase: r.a for r in collocations(odd).collect()}
    assert got == {"word word word": 29_998}
    assert collocations(odd.limit(0)).count() == 0


def test_proposals_hold_what_they_were_given(spark):
    hashes = np.random.default_rng(3).integers(-2**63, 2**63, 3000)
    held = propose(spark.createDataFrame([(int(h),) for h in hashes[:2000]], "hash long"))
    assert held.holds(hashes[:2000].view(np.uint64)).all()
    assert held.holds(hashes[2000:].view(np.uint64)).mean() < 0.01


def test_frequent_phrases_report_word_totals(spark):
    docs = spark.createDataFrame([("en", "a b a."), ("de", "c")], "lang string, text string")
    assert {tuple(r) for r in frequent_phrases(docs, least=2).collect()} == {
        ("en", 0, "", 3), ("de", 0, "", 1), ("en", 1, "a", 2)}


@pytest.mark.parametrize("text", ["", " ", "\t \t", None])
def test_blank_texts_have_no_words(text):
    assert BlockPhrases.of("en", [text], []).counts[0].sum() == 0


class Without:
    """A proposal that holds everything but some hashes."""

    def __init__(self, *hashes):
        self.hashes = np.array(hashes, np.uint64)

    def holds(self, hashes):
        return ~np.isin(hashes, self.hashes)


def test_three_words_are_counted_once_when_a_proposal_held_their_pairs_but_not_a_word():
    texts = ["grey heron stood"]
    first = Without(BlockPhrases.of("en", texts, []).hashes[0][0])
    passes = [BlockPhrases.of("en", texts, proposals) for proposals in ([first], [first, Without()])]
    assert [p.counts[2].sum() for p in passes] == [0, 1]
