"""Quality and language models: held-out accuracy and odd rows."""

import random

import numpy as np

from lumicat.llm.language_id import PIECE, CrossParser, fit_languages, predict_languages, suffix_automaton
from lumicat.llm.quality import fit_quality, label_sample, quality_scores
from tests.llm.rows import ODD_ROWS, frame, prose

SYLLABLES = {"xa": "ka lo mi tu", "yb": "sch ber ung ein", "zc": "éa ou que ñi"}


def invented(lang: str, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(40))


def test_quality_of_held_out_texts(spark):
    bad = lambda i: " | ".join(prose(i, 30).split()) if i % 4 else "spam " * 40
    rows = [(i, bad(i) if i % 2 else prose(i, 30)) for i in range(400)]
    labels = frame(spark, [(i, 1 - i % 2) for i in range(300)] + [(300, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(frame(spark, rows), labels, sample_per_label=100)
    assert len(model.labels) == 200
    scored = quality_scores(frame(spark, rows), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored if r.doc_id >= 300]
    assert len(right) == 100 and np.mean(right) > 0.95
    odd = quality_scores(frame(spark, ODD_ROWS), model).collect()
    assert len(odd) == len(ODD_ROWS) and all(0 <= r.score <= 1 for r in odd)


def test_label_sample_is_merged_from_short_lists(spark):
    labels = spark.range(5000).selectExpr("id AS doc_id", "int(id % 3) AS quality")
    picked = label_sample(labels, "doc_id", "quality", 1500)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") >= 2 and "Window" not in plan
    assert sorted((r.label, r["count"]) for r in picked.groupBy("label").count().collect()) == [(0, 1500), (1, 1500)]


def test_quality_without_labels_is_neutral(spark):
    labels = frame(spark, [], "doc_id long, quality int")
    scored = quality_scores(frame(spark, ODD_ROWS), fit_quality(frame(spark, ODD_ROWS), labels))
    assert {r.score for r in scored.collect()} == {0.5}


def test_automaton_accepts_just_the_substrings():
    rng = random.Random(8)
    text = [rng.randrange(3) for _ in range(60)]
    moves = suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(60) for j in range(i, 61)}
    for _ in range(2000):
        word, state = [rng.randrange(3) for _ in range(rng.randrange(1, 9))], 0
        for c in word:
            state = moves[state].get(c, -1) if state >= 0 else -1
        assert (state >= 0) == (tuple(word) in inside)


def test_phrases_match_greedy_parsing():
    training = {lang: " ".join(invented(lang, i) for i in range(3)) for lang in SYLLABLES}
    model = CrossParser.fit(training)
    letters = {lang: "".join(c if c.isalpha() else " " for c in t.lower()) for lang, t in training.items()}
    text = "".join(c if c.isalpha() else " " for c in invented("yb", 9) + " wxyz " + invented("xa", 9))[:PIECE]
    symbols = model.alphabet[np.frombuffer(text.encode("utf-32-le"), "<u4")].astype(np.int64)
    for lang, found in zip(model.languages, model.phrases(symbols[:, None])[:, 0]):
        count, phrase = 1, ""
        for c in text:
            if phrase + c in letters[lang]:
                phrase += c
            else:
                count, phrase = count + 1, c if c in letters[lang] else ""
        assert found == count


def test_language_of_held_out_and_odd_texts(spark):
    rows = [(i, invented(lang, i), lang) for lang in SYLLABLES for i in range(40)]
    model = fit_languages(frame(spark, rows[::2] + [(1, None, "xa"), (2, "abc", None), (3, "12", "nn")],
                                "doc_id long, text string, lang string"))
    assert model.languages == sorted(SYLLABLES)
    got = predict_languages(frame(spark, rows[1::2], "doc_id long, text string, truth string"), model).collect()
    assert all(r.language.lang == r.truth and 0 <= r.language.score <= 1 for r in got)
    odd = predict_languages(frame(spark, ODD_ROWS + [(11, "12 %% 3")]), model).collect()
    for r in odd:
        assert (r.language.lang == "und") == (not any(map(str.isalpha, r.text or "")))


def test_a_common_header_is_not_what_is_learned(spark):
    header = " ".join(invented("xa", 500 + i) for i in range(5))
    rows = [(i, header + " ".join(invented(lang, 50 * i + j) for j in range(20)), lang) for lang in SYLLABLES for i in range(10)]
    model = fit_languages(frame(spark, rows, "doc_id long, text string, lang string"))
    texts = [(lang, invented(lang, 2000 + i)) for lang in SYLLABLES for i in range(10)]
    assert model.predict([t for _, t in texts])[0] == [lang for lang, _ in texts]


def test_no_training_text_gives_unknown(spark):
    model = fit_languages(frame(spark, [], "doc_id long, text string, lang string"))
    assert {r.language.lang for r in predict_languages(frame(spark, ODD_ROWS), model).collect()} == {"und"}
