"""The corpus pipeline on a small corpus made up for this test, with repeated and null ids."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

WORDS = "the river runs over old stones and nobody counts how many birds cross it before the first snow of winter falls on quiet fields".split()


def test_stages_keep_one_row_of_each_group(spark, scratch):
    rng = np.random.default_rng(2)
    story = [" ".join(rng.choice(WORDS, 120)) for _ in range(60)]
    # Rows 0 to 2 are copies, two with the same id; the others differ, some without an id.
    rows = [(7, story[0]), (7, story[0]), (None, story[0])] + [(None if i % 9 == 0 else i, t) for i, t in enumerate(story[1:], 100)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string"
    docs = spark.createDataFrame([(i, t, None, f"s{n % 2}", len(t), "x") for n, (i, t) in enumerate(rows)] + [(5, None, None, None, None, None)], schema)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 61
    assert kept.where("doc_id is null").count() == sum(1 for i, t in rows[3:] if i is None)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(100, 140)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {"doc_id", "tokens", "sequence_id", "offset"} <= set(packed.columns) and packed.count() >= 50
    masked = corpus_pipeline.mask_documents(spark, docs, scratch)
    assert masked.schema == docs.schema and masked.count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), scratch).count() == 0
