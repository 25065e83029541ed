"""Every stage of the corpus pipeline takes effect and keeps clean documents."""

import os

from plain import prose

import corpus_pipeline
from farelens.llm.scratch import Scratch


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts, scratch = docs.columns, [docs.count()], Scratch(spark, "stages")
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch.save(stage(spark, docs, folder), "stage")
        counts.append(docs.count())
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > 0.7 * counts[0]


def test_rows_are_dropped_by_id_and_text(spark, tmp_path):
    a, b, c, item = (" ".join(prose(i, 60)) for i in range(4))
    # Id 3 stands for a copy of text a and for a text of its own; id 2 was delivered twice.
    rows = [(1, a), (2, b), (2, b), (3, a), (3, c), (4, item), (4, "clean " + c[::-1]), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    left = [(1, a), (2, b), (3, c), (4, item), (4, "clean " + c[::-1]), (None, a)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(left, key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_test_items(spark, kept, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((r for r in left if r[1] != item), key=str)
