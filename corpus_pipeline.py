"""Corpus pipeline: from raw documents to token ids.

Every stage takes (spark, docs, folder) and returns the documents it keeps; its result is written
as Parquet and read again as the next stage's documents. ``folder`` holds the tables that a stage
needs beside them: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import bpe, decontamination, minmax_dedup, quality, secrets
from farelens.llm.scratch import Scratch
from farelens.operators.joins import lookup_join

BROADCAST_ROWS = 500_000


def _with_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a hash of id and text, since different texts may share an id; null without an id."""
    return docs.withColumn("row_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts with their key as ``doc_id``."""
    return _with_key(docs).select(F.col("row_key").alias("doc_id"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key isn't in ``keys``; rows without an id stay."""
    keys = Scratch(docs.sparkSession, "dropped").save(keys.select("row_key").distinct(), "keys")
    return lookup_join(_with_key(docs), keys, "row_key", "left_anti", BROADCAST_ROWS).drop("row_key")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlikely to reach the wanted quality grade."""
    model = quality.train_grades(docs, quality.quality_ratings(spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.where(quality.grade_texts(F.col("text"), model)["tail_probability"] >= quality.CUT)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, and one row of those that repeat id and text."""
    scratch = Scratch(spark, "groups")
    found = minmax_dedup.near_duplicates(_by_key(docs)).where("doc_id is not null")
    groups = found.groupBy(F.col("doc_id").alias("row_key")).agg(F.min("component_id").alias("group"), F.count("*").alias("n"))
    groups = scratch.save(groups, "groups")
    ids = _with_key(docs).where("row_key is not null").groupBy("row_key").agg(F.min("doc_id").alias("doc_id"))
    firsts = groups.join(ids, "row_key").groupBy("group").agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias("row_key"))
    firsts = scratch.save(firsts, "firsts")
    once = _without(docs, groups.join(firsts, "row_key", "left_anti"))
    repeated = scratch.save(groups.where("n > 1").join(firsts, "row_key", "left_semi").select("row_key"), "repeated")
    if repeated.isEmpty():
        return once
    again = lookup_join(_with_key(docs), repeated, "row_key", "left_semi", BROADCAST_ROWS)
    return _without(once, repeated).unionByName(again.dropDuplicates(["row_key"]).drop("row_key"))


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = decontamination.find_test_items(_by_key(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.withColumnRenamed("doc_id", "row_key"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mask and bring ``n_chars`` up to date."""
    text = F.col("text")
    masked = docs.withColumn("text", secrets.mask_spans(text, secrets.secret_spans(text)))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode_as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode_texts(docs, bpe.tokenizer_path(), decode=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_test_items),
    ("secret masking", mask_secrets),
    ("token encoding", encode_as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
