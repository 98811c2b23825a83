"""Each stage of the corpus pipeline on small tables with odd rows."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from lumicat.llm.queries import byte_tokenizer
from tests.llm.rows import ODD_ROWS, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_hand_on_whole_documents(spark, tmp_path):
    notice = "All pages of this site are free to copy for everyone"
    rows = [(100 + i, f"{prose(i, 80)}\n{notice}", "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(200 + i, prose(7, 90), None, None, None) for i in range(20)]
    rows += [(300 + i, " | ".join(prose(i, 60).split()), "en", "s1", 1) for i in range(60)]
    rows += [(d, t, "en", "s0", None) for d, t in ODD_ROWS]
    docs = spark.createDataFrame(rows, SCHEMA)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(100 + i, 1) for i in range(0, 60, 2)] + [(200, 1), (4, 1), (7, 1), (8, 1), (2, 1)]
    spark.createDataFrame(labels + [(300 + i, 0) for i in range(0, 60, 2)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")

    good = pipeline.keep_good_documents(spark, docs, folder)
    left = Counter(r.doc_id for r in good.collect())
    assert good.columns == docs.columns and not any(300 <= (d or 0) for d in left) and sum(left[100 + i] for i in range(60)) == 60

    lined = pipeline.drop_repeated_lines(spark, docs, folder).collect()
    assert len(lined) == len(rows) and not any(notice in (r.text or "") for r in lined)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lined)

    single = pipeline.keep_one_of_each_group(spark, docs, folder).collect()
    assert Counter(r.text for r in single)[prose(7, 90)] == 1 and len({r.text for r in single}) == len(single)

    mixed = pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns and set(Counter(mixed.collect()).values()) <= set(range(1, 61))
    assert pipeline.run(spark, folder).columns[:2] == ["doc_id", "piece"]


def test_packed_tokens_lead_back_to_the_texts(spark, tmp_path):
    rows = [(i, f"{prose(i, 40 * i)} <|endoftext|> ñ", "en", "s", None) for i in range(60)] + [(60, None, None, None, None)]
    packed = pipeline.pack_sequences(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    ids = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(byte_tokenizer())
    assert len(packed) > len(rows) and all(found[-1] == 0 for found in ids.values())
    assert {d: tokenizer.decode(found[:-1], skip_special_tokens=False) for d, found in ids.items()} == {
        d: text or "" for d, text, *_ in rows}


def test_empty_documents(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
