"""The corpus pipeline over a small corpus whose survivors are known."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    words = [a + b + c for a in ("ba", "ko", "mi", "tu") for b in ("ra", "se", "lo", "ni") for c in ("n", "m", "st", "")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    # Made up for the test: "zorkface" and "grubnik" stand for insults.
    docs = [(i, f"{text(30)} you zorkface grubnik {text(10)} zorkface") for i in range(60)]
    docs += [(i, text(60)) for i in range(60, 200)]
    item = text(20)
    docs += [(200, docs[100][1]), (201, f"{text(40)} {item} {text(40)}"), (202, docs[199][1] + " " + text(300)), (203, None)]
    labels = [(i, 1, int(i < 60)) for i in range(200) if i % 2]
    tables = {
        "documents": ([(i, t, "en", "web", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [*range(60, 200), 202]  # a mix takes no document without words
    assert got[0].start == 0 and all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:]))
