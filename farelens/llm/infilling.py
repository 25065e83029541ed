"""Fill-in-the-middle: texts cut into prefix, middle and suffix, and put together with the middle last.

A model that learns from such texts can complete a gap from both of its sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
CUTS = "struct<n:long,first:int,second:int>"


@dataclass(frozen=True)
class Layout:
    """How texts are rearranged: the marks, and the percentages of texts changed and of those led by the suffix."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    changed: int = 100
    suffix_first: int = 50
    seed: int = 7


def cut_points(text: Column, first: Column, second: Column, unit: str = LINE) -> Column:
    """Number of units in a text, and the code points where its middle starts and ends.

    The middle lies between two units, given as numbers that are taken modulo the unit count plus one.
    One match of the whole text keeps the end of every unit, so nothing is searched for twice. The units
    must cover any text without gaps.
    """
    whole = f"({unit})*"

    @F.arrow_udf(CUTS)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        match = regex.compile(whole).fullmatch
        for texts, one, other in batches:
            rows = []
            for t, a, b in zip(texts, one.to_pylist(), other.to_pylist()):
                ends = [0, *match(t.as_py()).ends(1)]
                low, high = sorted((a % len(ends), b % len(ends)))
                rows.append((len(ends) - 1, ends[low], ends[high]))
            n, start, end = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["n", "first", "second"]
            )

    return cut(text, first, second)


def move_middles(docs: DataFrame, layout: Layout = Layout(), unit: str = LINE) -> DataFrame:
    """Rearrange the texts of ``docs``; cuts and forms follow from ``doc_id`` and the layout's seed alone.

    Returns one row per input row: ``doc_id``, ``n`` (units in the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``: the text itself, with null lengths. Plain are empty and null texts,
    texts that hold a mark already, and those left out by ``layout.changed``. Rows without ``doc_id`` are
    drawn alike; rows of one ``doc_id`` and text give equal results.
    """
    digest = F.sha2(F.concat(F.lit(f"{layout.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")

    text = F.col("text")
    marked = text.contains(layout.prefix) | text.contains(layout.suffix) | text.contains(layout.middle)
    form = (
        F.when((text == "") | marked | (draw(2) % 100 >= layout.changed), "plain")
        .when(draw(3) % 100 < layout.suffix_first, "spm")
        .otherwise("psm")
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = texts.select("doc_id", "text", form.alias("form"), cut_points(text, draw(0), draw(1), unit).alias("cut"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(layout.prefix), F.substring(text, F.lit(1), first))
    suffix = F.concat(F.lit(layout.suffix), F.substring(text, second + 1, F.length(text)))
    middle = F.concat(F.lit(layout.middle), F.substring(text, first + 1, second - first))
    changed = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(changed, first.cast("long")).alias("prefix_chars"),
        F.when(changed, (second - first).cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
        .alias("output"),
    )


def restore_text(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The text that a rearranged one was made from."""
    p, s, m = (re.escape(mark) for mark in (layout.prefix, layout.suffix, layout.middle))
    return (
        F.when(form == "psm", F.regexp_replace(output, f"(?s)^{p}(.*?){s}(.*?){m}(.*)", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"(?s)^{s}(.*?){p}(.*?){m}(.*)", "$2$3$1"))
        .otherwise(output)
    )


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, lengths and digests of every document with its middle moved, and of the text restored from it."""
    moved = move_middles(spark.read.parquet(f"{folder}/documents.parquet"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
