"""Every stage of the corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["river", "Stone", "market", "été", "garden"]) + str(pick.randrange(99)) for _ in range(n))


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    line, item = prose(12, 1), prose(40, 2)
    texts = [f"{prose(40, 10 + i)}\n{line}" for i in range(8)] + [prose(60, 50), prose(60, 50), f"{prose(9, 51)} {item} {prose(9, 52)}", None, "", prose(20000, 53)]
    clash = "kept_text string, n_lines string, n_dropped int, _gone long, decoded string, kept boolean, score double"
    rows = [(i, t, 1, "a", "b", 3, 4, "c", True, 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], f"doc_id long, text string, n_chars long, {clash}")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name, stage in list(stages.items())[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
    cut = stages["line_dedup"](spark, docs, scratch).collect()
    assert {r.doc_id for r in cut if line in (r.text or "")} == {7} and all(r.n_chars == len(r.text) and r.kept_text == "a" for r in cut)
    assert {r.doc_id for r in stages["near_dedup"](spark, docs, scratch).collect()} == set(range(len(texts))) - {9}
    assert {r.doc_id for r in stages["decontamination"](spark, docs, scratch).collect()} == set(range(len(texts))) - {10}
    found = corpus_pipeline.run(spark, scratch)
    assert found.where("not round_trip").isEmpty() and {r.doc_id for r in found.select("doc_id").collect()} >= set(range(8))
    assert found.where("doc_id = 0").count() == 2
