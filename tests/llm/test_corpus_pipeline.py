"""The order of training survives the files between stages. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_position_restores_training_order(spark, tmp_path):
    rows = [(i, f"text {i} " * (2000 if i % 97 == 0 else 1 + i % 5), f"s{i % 4}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_documents(spark, docs, "")
    order = [r.doc_id for r in mixed.select("doc_id").collect()]
    edges = [0, 0.02, 0.5, 0.55, 1.1]
    for number, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        part = mixed.where((mixed.position >= low) & (mixed.position < high))
        part.coalesce(1).write.parquet(f"{tmp_path}/mix/part={number}")
    reread = spark.read.parquet(f"{tmp_path}/mix").drop("part")
    tokens = corpus_pipeline.encoded_documents(spark, reread, "")
    assert tokens.columns == ["doc_id", "ids", "position"]
    assert [r.doc_id for r in tokens.collect()] != order
    assert [r.doc_id for r in tokens.orderBy("position", "doc_id").collect()] == order


def test_columns_of_any_name_pass_through(spark, tmp_path):
    # Names that the stages use themselves; the position of an earlier mix gives way to the new one.
    words = [" ".join(f"w{(i * k * k) % 997}x" for k in range(3, 120)) for i in range(40)]
    rows = [(i, w, f"s{i % 3}", "en", "kept", 7.5, "row") for i, w in enumerate([*words, None, "", words[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, kept string, position double, row string")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    assert docs.columns == ["doc_id", "ids", "position"]
    assert docs.where("position >= 0 and position <= 1").count() == docs.count()
