"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Equal roots mean equal texts. Where roots differ, the branches that differ show which paragraphs
were edited, and the share of common leaves tells how alike two texts are. Everything runs inside
SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A leaf ends after a sentence, or after this many characters where none ends.
LEAF_CHARS = 120
LEAF = rf"(?s).{{0,{LEAF_CHARS - 2}}}?[.!?]\s|.{{1,{LEAF_CHARS}}}"
# The opening of a text is cut finer, so that short texts have leaves to share too: its first three
# characters, then words or pieces of eight characters.
OPENING_CHARS = 120
OPENING_LEAF = r"(?s)^.{1,3}|\S{0,8}\s|\S{1,8}"
LEAF_DIGITS = 8


def merkle_tree(text: Column) -> Column:
    """The tree of a text: ``root`` and ``sections`` (digest, paragraphs (digest, leaves)).

    A section ends after a blank line, a paragraph after a line break, a leaf after a sentence; in the
    opening of the first paragraph, a leaf ends after a word.
    The leaves put together are the text itself, so no difference between two texts goes unseen.
    A null text has the tree of an empty one, which has no leaves.
    """

    def join(children: Column) -> Column:
        return F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ","), 256)

    def paragraph(part: Column, is_first: Column) -> Column:
        opening = F.when(is_first, F.substring(part, 1, OPENING_CHARS)).otherwise("")
        rest = F.when(is_first, F.substring(part, F.lit(OPENING_CHARS + 1), F.length(part))).otherwise(part)
        pieces = F.concat(
            F.regexp_extract_all(opening, F.lit(OPENING_LEAF), F.lit(0)), F.regexp_extract_all(rest, F.lit(LEAF), F.lit(0))
        )
        leaves = F.transform(pieces, lambda s: F.sha2(s, 256))
        short = F.transform(leaves, lambda h: F.substring(h, 1, LEAF_DIGITS))
        return F.struct(F.sha2(F.array_join(leaves, ","), 256).alias("digest"), short.alias("leaves"))

    def section(part: Column, i: Column) -> Column:
        paragraphs = F.transform(F.split(part, r"(?<=\n)", -1), lambda p, j: paragraph(p, (i == 0) & (j == 0)))
        return F.transform(F.array(paragraphs), lambda p: F.struct(join(p).alias("digest"), p.alias("paragraphs")))[0]

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)", -1), section)
    return F.transform(F.array(sections), lambda s: F.struct(join(s).alias("root"), s.alias("sections")))[0]


def tree_leaves(tree: Column) -> Column:
    """All leaves of a tree, in the order of the text."""
    return F.flatten(F.transform(tree["sections"], lambda s: F.flatten(s["paragraphs"]["leaves"])))


def likeness(left: Column, right: Column) -> Column:
    """Different leaves that two trees share, as a part of all their different leaves; 1 if neither has any."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / union)


def edited_paragraphs(left: Column, right: Column) -> Column:
    """Places (section, paragraph), from 0, of ``left``'s paragraphs that don't occur in ``right``.

    Branches with equal digests are skipped whole.
    """
    known_sections = right["sections"]["digest"]
    known = F.flatten(F.transform(right["sections"], lambda s: s["paragraphs"]["digest"]))

    def places(section: Column, i: Column) -> Column:
        found = F.transform(
            section["paragraphs"],
            lambda p, j: F.when(~F.array_contains(known, p["digest"]), F.struct(i.alias("section"), j.alias("paragraph"))),
        )
        nothing = F.array().cast("array<struct<section:int,paragraph:int>>")
        return F.when(F.array_contains(known_sections, section["digest"]), nothing).otherwise(F.filter(found, lambda x: x.isNotNull()))

    return F.flatten(F.transform(left["sections"], places))


def in_id_ranges(docs: DataFrame) -> DataFrame:
    """Add ``bucket``: ranges of ``doc_id`` of about as many rows each, about as many ranges as rows in a range.

    The limits are quantiles, so gaps between ids and far-out ids leave the ranges even. Rows without
    ``doc_id`` have no bucket.
    """
    n = docs.select(F.count("doc_id")).first()[0]
    ranges = math.ceil(4 * math.sqrt(max(n, 1)))
    shares = [i / ranges for i in range(1, ranges)]
    limits = docs.select(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] or [0]
    splits = [-math.inf, *sorted({float(x) for x in limits}), math.inf]
    placed = docs.withColumn("place", F.coalesce("doc_id", F.lit(0)).cast("double"))
    placed = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(placed).drop("place")
    return placed.withColumn("bucket", F.when(F.col("doc_id").isNotNull(), F.col("bucket")))


def with_next(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Add ``next_<name>`` of the row with the next higher ``doc_id`` for every carried column.

    The last row is followed by the first. Rows are cut into ranges of ids; each range also gets a
    copy of the row that follows it, so neighbours meet without one task seeing all rows. Rows of one ``doc_id`` follow one another in the order of the
    carried columns. Rows without ``doc_id`` are ordered among themselves, and their last has no next.
    """
    low = docs.agg(F.min("doc_id")).first()[0] or 0
    docs = in_id_ranges(docs)
    firsts = docs.where("doc_id is not null").groupBy("bucket").agg(F.min("doc_id").alias("first"))
    ahead = F.lead("first").over(Window.orderBy("bucket"))
    # At most about 4 * sqrt(n) rows: small enough for one task and for a broadcast.
    follows = firsts.select("bucket", F.coalesce(ahead, F.lit(low)).alias("doc_id"))
    copies = docs.drop("bucket").join(F.broadcast(follows), "doc_id").withColumn("copy", F.lit(True))
    both = docs.withColumn("copy", F.lit(False)).unionByName(copies)
    order = Window.partitionBy("bucket").orderBy("copy", "doc_id", *carried)
    led = both.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in carried])
    return led.where("not copy").drop("copy", "bucket")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its last quarter taken from the next document.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (root, then all leaves), ``near_edited``, ``near_next`` (likeness to the
    edited and to the next text) and ``edited_paragraphs`` (where the edit shows). A null text is empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("tree", merkle_tree(F.col("text")))
    led = with_next(marked, ["text", "tree"])
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    tail = F.coalesce(F.substring(F.col("next_text"), F.lit(1), cut), F.lit(""))
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), tail)
    led = led.select("doc_id", n.cast("long").alias("n_chars"), "tree", "next_tree", edited.alias("edited"))
    led = led.withColumn("edited_tree", merkle_tree(F.col("edited")))
    led = led.select(
        "*", tree_leaves(F.col("tree")).alias("own"), tree_leaves(F.col("edited_tree")).alias("new"),
        tree_leaves(F.col("next_tree")).alias("other"),
    )

    def shown(tree: str, leaves: str) -> Column:
        return F.concat(F.col(tree)["root"], F.lit(":"), F.array_join(leaves, ""))

    return led.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        shown("tree", "own").alias("fingerprint"),
        shown("edited_tree", "new").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"),
        F.coalesce(likeness(F.col("own"), F.col("other")), F.lit(0.0)).alias("near_next"),
        edited_paragraphs(F.col("tree"), F.col("edited_tree")).alias("edited_paragraphs"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with an edited text beside each."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
