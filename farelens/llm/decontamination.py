"""Benchmark decontamination: find short test items inside long documents.

The test items are split by size. An item of n shingles is represented by its k smallest shingle
hashes, with k fixed by the size class: small classes take more than a quarter of the item, so an
item that is three quarters present can't be missed; large ones take enough that a miss has a
chance below 1e-12. A document that holds any of them is a candidate, and the exact share of the
item's shingles in the document decides. Everything runs inside SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.scratch import Scratch
from farelens.operators.joins import lookup_join

SHINGLE = 5
CONTAINMENT = 0.75
SKETCH = 20
BROADCAST_ROWS = 500_000


def word_shingles(text: Column) -> Column:
    """Hashes of all five-word runs of a text in lower case; a shorter text is one run, a blank one has none."""
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+", -1), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        each = F.transform(
            F.sequence(F.lit(0), F.size(h) - SHINGLE), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE)])
        )
        nothing = F.array().cast("array<bigint>")
        return F.when(F.size(h) >= SHINGLE, each).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(nothing)

    # The one-element array makes the word hashes a value that is computed once per text.
    return F.coalesce(F.transform(F.array(hashes), runs)[0], F.array().cast("array<bigint>"))


def sketch_items(items: DataFrame, containment: float, most: int = SKETCH) -> DataFrame:
    """One row per item with its distinct ``shingles``, their number ``n_item`` and its ``sketch``.

    Size class c holds items of 2**c to 2**(c + 1) - 1 shingles; its sketch has one hash more than
    the largest of them can lack, and ``most`` at most.
    """
    cut = items.select("item_id", F.array_sort(F.array_distinct(word_shingles(F.col("text")))).alias("shingles"))
    cut = cut.withColumn("n_item", F.size("shingles")).where("n_item > 0")
    largest = F.pow(F.lit(2.0), F.floor(F.log2("n_item")) + 1) - 1
    keep = F.least(F.floor(largest * (1 - containment)) + 1, F.lit(most)).cast("int")
    return cut.withColumn("sketch", F.slice("shingles", F.lit(1), keep))


def find_test_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``containment``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``item_id``, ``n_item`` (different shingles of the item), ``n_found``
    and ``containment``, one row per pair. Null, empty and blank texts match nothing; a text of fewer
    than five words matches only one with the same words. Rows without an id are left out, and rows
    that repeat an id answer together, by their best row.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = scratch.save(sketch_items(items.select("item_id", "text").where("item_id is not null"), containment), "items")
    keys = items.select("item_id", F.explode("sketch").alias("shingle"))
    each = docs.select("doc_id", F.explode(word_shingles(F.col("text"))).alias("shingle"))
    near = lookup_join(each, keys, "shingle", "inner", BROADCAST_ROWS).select("doc_id", "item_id").distinct()
    near = scratch.save(near, "candidates")

    wanted = lookup_join(near, items.drop("sketch"), "item_id", "inner", BROADCAST_ROWS // 10)
    texts = lookup_join(docs, near.select("doc_id").distinct(), "doc_id", "inner", BROADCAST_ROWS)
    held = texts.select("doc_id", word_shingles(F.col("text")).alias("held"))
    found = held.join(wanted, "doc_id").select(
        "doc_id", "item_id", "n_item", F.size(F.array_intersect("shingles", "held")).alias("n_found")
    )
    found = found.groupBy("doc_id", "item_id").agg(F.max("n_item").alias("n_item"), F.max("n_found").alias("n_found"))
    return found.withColumn("containment", F.col("n_found") / F.col("n_item")).where(F.col("containment") >= containment)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    read = spark.read.parquet
    return find_test_items(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
