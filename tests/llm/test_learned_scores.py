"""Held-out accuracy of the two learned text scores, and texts that hold nothing."""

import os

import pytest
from pyspark.sql import functions as F

from farelens.llm import quality, toxicity

ODD = [(1, None), (2, ""), (3, " \n"), (4, "word " * 50000), (4, "word " * 50000)]


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_on_held_out_texts(spark, tables):
    docs, labels = tables
    held = F.col("doc_id") % 4 == 1
    model = quality.train_grades(docs, quality.quality_ratings(labels.where(~held)))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    graded = docs.where(held).select("doc_id", quality.grade_texts(F.col("text"), model)["tail_probability"].alias("p"))
    right = graded.join(labels, "doc_id").agg(F.avg(((F.col("p") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    assert all(0 <= r.p <= 1 for r in odd.select(quality.grade_texts(F.col("text"), model)["tail_probability"].alias("p")).collect())


def test_a_missing_quality_is_no_grade(spark):
    labels = spark.createDataFrame([(1, 0, 0), (2, 1, 1), (3, 1, None), (4, None, 1), (5, None, None)], "doc_id long, quality long, toxic long")
    assert {r.doc_id: r.grade for r in quality.quality_ratings(labels).collect()} == {1: 0, 2: 1, 3: 2, 4: None, 5: None}


def test_toxicity_on_held_out_texts(spark, tables):
    docs, labels = tables
    held = toxicity.is_held_out(F.col("doc_id"))
    grammar = toxicity.train_grammar(docs, labels.where(~held))
    found = toxicity.score_toxicity(docs.where(held), grammar).join(labels, "doc_id").toPandas()
    hits = ((found["predicted"] == 1) & (found["toxic"] == 1)).sum()
    assert hits / found["toxic"].sum() > 0.85 and hits / found["predicted"].sum() > 0.85
    odd = toxicity.score_toxicity(spark.createDataFrame(ODD, "doc_id long, text string"), grammar).collect()
    assert len(odd) == len(ODD) and all(r.predicted == 0 for r in odd)


def test_without_labels(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    model = quality.train_grades(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert docs.select(quality.grade_texts(F.col("text"), model)["tail_probability"].alias("p")).distinct().collect()[0].p == 0.5
    grammar = toxicity.train_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in toxicity.score_toxicity(docs, grammar).collect()} == {0}


def test_cues_change_the_channel():
    grammar = toxicity.Grammar({"fool*": 2.0})
    plain, aimed, negated, reported = (grammar.features(t)[1:5].argmax() for t in ("such fools.", "you fool!", "you are not a fool", "he said you fool"))
    assert (plain, aimed, negated, reported) == (toxicity.PLAIN, toxicity.AIMED, toxicity.NEGATED, toxicity.REPORTED)
