"""The pipeline's stages on rows whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline
from ripple.llm.tables import saved


def test_rows_are_dropped_whatever_their_ids(spark, tmp_path):
    # All texts are made up for the test.
    say = lambda word, n=40: " ".join(f"{word}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(n))
    leaked = say("item")
    rows = [(None, say("copy")), (None, say("copy")), (1, say("copy")), (2, say("twice")), (2, say("twice")),
            (3, say("near", 80)), (None, say("near", 80) + " end"), (4, leaked), (4, say("clean")), (None, leaked + " more")]
    tables = {"documents": (rows, "doc_id long, text string"), "labels": ([(1, 0)], "doc_id long, toxic int"),
              "benchmark": ([("b1", leaked)], "item_id string, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = saved(stage(spark, docs, str(tmp_path)), f"odd-ids-{name}")
    kept = sorted((row.doc_id, row.text) for row in docs.collect())
    assert kept == [(1, say("copy")), (2, say("twice")), (3, say("near", 80)), (4, say("clean"))]
