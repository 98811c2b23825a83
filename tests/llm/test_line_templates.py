"""Recurring line templates: what goes, what stays, odd rows."""

import random
import time
from collections import Counter

from pyspark.sql import functions as F

from lumicat.llm.line_templates import drop_recurring_lines, line_templates
from tests.llm.rows import ODD_ROWS, frame, prose

NOTICE = "Read the terms of use before you copy any part of this page"


def cleaned(spark, rows, **options):
    return {r.doc_id: r for r in drop_recurring_lines(frame(spark, rows), **options).collect()}


def test_templates_with_variable_fields_go(spark):
    names = "anna bela cora dina edda fina gina hela iris jana kira lena".split()
    rows = [(i, f"{prose(i)}\n{NOTICE}\nPage {i} of 90\nThis story was first told by {n} in our daily paper\n"
                f"{prose(100 + i)}") for i, n in enumerate(names)]
    got = cleaned(spark, rows)
    for i, text in rows:
        assert got[i].text == prose(i) + "\n" + prose(100 + i)
        assert got[i].dropped_lines == text.split("\n")[6:9]


def test_rare_lines_and_copied_documents_stay(spark):
    rows = [(i, f"{prose(i)}\n{NOTICE}") for i in range(9)] + [(50 + i, prose(77, 200)) for i in range(30)]
    assert {d: r.text for d, r in cleaned(spark, rows).items()} == dict(rows)


def test_shared_lines_go_whatever_else_a_document_holds(spark):
    block = [f"{prose(900 + i, 9)[:-1]} as the licence says" for i in range(10)]
    notices = [f"{prose(800 + i, 9)[:-1]} on every page" for i in range(12)]
    rows = [(i, "\n".join([prose(i, 50), *block])) for i in range(30)]
    rows += [(100 + i, f"{prose(100 + i, 10)}\n{notices[i % 12]}") for i in range(240)]
    copied = f"{prose(77, 200)}\n{notices[0]}"
    got = cleaned(spark, rows + [(1000 + i, copied) for i in range(60)])
    assert all(got[i].text == prose(i, 50) for i in range(30))
    assert all(got[100 + i].text == prose(100 + i, 10) for i in range(240))
    assert all(got[1000 + i].text == prose(77, 200) for i in range(60))


def test_copies_with_edited_lines_stay(spark):
    lines = prose(5, 300).split("\n")
    rows = [(i, "\n".join(lines[:i % 30] + [prose(600 + i, 10)] + lines[i % 30 + 1:])) for i in range(200)]
    rows += [(200 + i, "\n".join(lines).replace(lines[i % 30], lines[i % 30][:-1] + "ed" * (1 + i // 30))) for i in range(200)]
    assert {d: r.text for d, r in cleaned(spark, rows).items()} == dict(rows)


def test_one_long_line_takes_no_time(spark):
    rows = [(1, "x" * 1_000_000), (2, "12 " + "y" * 1_000_000 + "3 z")]
    before = time.monotonic()
    leaves = {r.doc_id: r.leaves for r in frame(spark, rows).select("doc_id", line_templates(F.col("text")).alias("leaves")).collect()}
    assert time.monotonic() - before < 20
    same = spark.createDataFrame([("0 0 z",)], "text string").select(line_templates(F.col("text")).alias("leaves")).first().leaves
    assert leaves[2] == same


def plain_result(texts, least=10):
    """The same decisions with plain sets of words, for texts that are no copies."""
    def leaves(line):
        tokens = ["0" if any(c in "0123456789" for c in t) else t for t in line.split()]
        n, step = len(tokens), -(-(len(tokens) - 2) // 3)
        if n < 8:
            return {tuple(tokens)} - {()}
        return {tuple(tokens)} | {(i, *tokens[:2 + i * step], None, n, *tokens[2 + (i + 1) * step:]) for i in range(3)}
    texts = [t.split("\n") for t in texts]
    seen = Counter(leaf for lines in texts for leaf in set().union(*map(leaves, lines)))
    frequent, around = {leaf for leaf, n in seen.items() if n >= least}, {}
    for lines in texts:
        own = [x for x in lines if leaves(x) and not leaves(x) & frequent]
        shared = [x for x in lines if leaves(x) & frequent]
        if own and len(own) >= 0.2 * (len(own) + len(shared)):
            for leaf in set().union(*map(leaves, shared)) & frequent if shared else ():
                around.setdefault(leaf, set()).add("\n".join(own))
    gone = {leaf for leaf, found in around.items() if len(found) >= least}
    return ["\n".join(x for x in lines if not leaves(x) & gone) for lines in texts]


def test_same_lines_go_as_by_plain_counting(spark):
    rng = random.Random(3)
    forms = [f"{prose(700 + i, 4)[:-1]} {{}} {prose(750 + i, 1 + i)[:-1]}" for i in range(10)]
    texts = []
    for i in range(150):
        lines = prose(2000 + i, 80).split("\n") + ["", f"  {i}  ", "a 7"][:i % 4]
        for form in rng.sample(forms, 3):
            lines.insert(rng.randrange(len(lines)), form.format(rng.choice([i, "anna", "two words", f"x{i}"])))
        texts.append("\n".join(lines))
    got = cleaned(spark, list(enumerate(texts)))
    want = plain_result(texts)
    assert [got[i].text for i in range(150)] == want and want != texts


def test_odd_rows_are_returned_whole(spark):
    got = drop_recurring_lines(frame(spark, ODD_ROWS)).collect()
    assert sorted(((r.doc_id, r.text, r.print, r.n) for r in got), key=repr) == sorted(
        ((d, t, "x", 2) for d, t in ODD_ROWS), key=repr)
    assert drop_recurring_lines(frame(spark, [])).count() == 0
