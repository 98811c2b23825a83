"""Made-up texts with the odd cases every text operator must take."""

import random

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu ra se ti vo wu".split() for b in "ln mr st th ck da".split()]


def prose(seed: int, words: int = 60) -> str:
    """Invented sentences, ten words a line."""
    rng = random.Random(seed)
    picked = [rng.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(picked[i:i + 10]) + "." for i in range(0, words, 10))


def frame(spark, rows, schema="doc_id long, text string"):
    """Rows with extra columns whose names clash with the operators' own."""
    base = spark.createDataFrame(rows, schema)
    return base.selectExpr("*", "'x' AS print", "1 AS row", "2 AS n", "'y' AS root", "3 AS component_id")


ODD_ROWS = [(1, None), (2, ""), (3, "  \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, "one"), (None, None),
            (6, "ÀÉ ñandú œuvre"), (7, "x" * 50_000), (8, "word " * 30_000), (9, "a b c d"), (10, "A B\nC  D")]
