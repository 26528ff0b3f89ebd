"""The corpus pipeline over a small table with odd rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from bourse.llm.temperature_mixing import mix


def test_mixing_sources_keeps_every_row(spark, scratch):
    rows = [(i, "a b c d" if i < 5 else "", "one") for i in range(40)] + [(None, "no id", "one"), (50, "", "wordless")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = corpus_pipeline.mix_sources(spark, table, scratch).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, rows))
    assert mix(table).count() == 41  # all but the source without words


def test_stages_take_odd_rows_and_keep_clean_documents(spark, scratch):
    # Made-up words; documents with a label of 0 shout.
    random = np.random.default_rng(5)
    words = np.array([a + b for a in "sun tree river stone bird house road light".split() for b in ("", "ly", "er", "ed", "ing")])
    texts = {i: "\n".join(" ".join(random.choice(words, 12)) for _ in range(5)) for i in range(200)}
    texts |= {i: texts[i].upper().replace(" ", "!! ") for i in range(0, 200, 4)}
    texts |= {200: texts[1], 201: texts[1] + " end", 202: None, 203: "", 204: "word " * 30_000}
    rows = [(i, t, "en", "a" if i % 3 else None, len(t or ""), 0) for i, t in texts.items()]
    rows += [rows[5], (205, texts[7], None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, id int")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(150)], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == table.columns, name
    kept = [r.doc_id for r in docs.select("doc_id").collect()]
    clean = {i for i in range(200) if i % 4}
    assert clean <= set(kept) and not set(kept) & {*range(0, 200, 4), 200, 201, 205}
    assert kept.count(5) in (2, 4)  # its row was there twice
    found = corpus_pipeline.run(spark, scratch)
    assert found.count() == len(kept)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, table.limit(0), scratch).count() == 0
