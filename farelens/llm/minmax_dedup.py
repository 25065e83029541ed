"""Near-duplicate groups of documents by min-max hashing.

Each document is a set of five-word shingles. One evaluation of a permutation yields two
signature values, the minimum and the maximum, so 192 permutations fill 64 bands of six
values. Documents that agree on a band fall into one cluster; inside clusters the full sets
are compared, and only pairs whose exact similarity reaches the threshold are linked.

* Equal sets are folded into one node first, so a text copied a million times costs one node.
* A cluster is cut into blocks of bounded size. Every block is compared with the first one;
  what that leaves outside the cluster's main group is then compared with all blocks. Every
  pair of sets in a cluster is therefore compared or already connected, and no task ever holds
  more than a few blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelens.llm.components import connected_components
from farelens.llm.scratch import Scratch
from farelens.llm.wordhash import U, hash_words, in_chunks, mix

SHINGLE = 5
PERMUTATIONS = 192
BAND_VALUES = 6
BLOCK = 1000
SMALL_ROWS = 500_000

_RNG = np.random.default_rng(7)
_MULTIPLY = (_RNG.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_ADD = _RNG.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)[:, None]
_SALT = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=U)).reshape(-1, BAND_VALUES)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of every text; a text under five words is one shingle."""
    for a, b in in_chunks(texts):
        w = hash_words(texts[a:b], lower=True)
        runs = w.run_hashes(SHINGLE)
        short = w.spans(w.first[:-1], w.first[1:])
        for i in range(b - a):
            lo, hi = w.first[i], w.first[i + 1]
            if hi - lo >= SHINGLE:
                yield np.unique(runs[lo : hi - SHINGLE + 1])
            else:
                yield short[i : i + 1] if hi > lo else runs[:0]


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit value per band from the minima and maxima under every permutation."""
    x = (shingles >> U(32)).astype(np.uint32)
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    for i in range(0, len(x), 4096):
        y = x[None, i : i + 4096] * _MULTIPLY + _ADD
        np.minimum(low, y.min(axis=1), out=low)
        np.maximum(high, y.max(axis=1), out=high)
    values = np.concatenate((low, high)).astype(U).reshape(-1, BAND_VALUES)
    return mix((mix(values + U(1)) * (_SALT | U(1))).sum(axis=1) + _SALT[:, 0])


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: set[int] = set()
    for frame in batches:
        sizes, nodes, bands = [], [], []
        for s in shingle_sets(frame["text"].tolist()):
            sizes.append(len(s))
            node = int((mix(s).sum(dtype=U) + U(len(s))).view(np.int64)) if len(s) else None
            nodes.append(node)
            if node is None or node in seen:
                bands.append(None)
            else:
                seen.add(node)
                bands.append(band_hashes(s).view(np.int64))
        yield pd.DataFrame(
            {"doc_id": frame["doc_id"], "n_shingles": sizes, "node": pd.array(nodes, dtype="Int64"), "bands": bands}
        )


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the index of the first set that it is connected to by exact similarity."""
    root = np.full(len(sets), -1)
    left = np.arange(len(sets))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    rows = [codes[e - n : e] for e, n in zip(ends, sizes)]
    mark = np.zeros(codes.max() + 1, dtype=np.int64)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first] = first
        queue = [first]
        left = left[root[left] < 0]
        flat = np.concatenate([rows[i] for i in left]) if len(left) else codes[:0]
        stale = 0
        while queue and len(left):
            i = queue.pop()
            mark[rows[i]] = 1
            starts = np.concatenate(([0], np.cumsum(sizes[left])[:-1]))
            common = np.add.reduceat(mark[flat], starts)
            mark[rows[i]] = 0
            hit = (100 * common >= percent * (sizes[left] + sizes[i] - common)) & (root[left] < 0)
            root[left[hit]] = first
            queue.extend(left[hit].tolist())
            stale += int(hit.sum())
            if stale * 4 > len(left):
                left = left[root[left] < 0]
                flat = np.concatenate([rows[j] for j in left]) if len(left) else codes[:0]
                stale = 0
    return root


def _link_groups(percent: int):
    def link(frame: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(frame["text"].tolist()))
        root = link_sets(sets, percent)
        nodes = frame["node"].to_numpy()
        return pd.DataFrame({"cluster": frame["cluster"], "a": nodes, "b": nodes[root]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by (cluster, part); a group may continue in the next batch.
        held: pd.DataFrame | None = None
        for frame in batches:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            change = (frame["cluster"].diff().ne(0) | frame["part"].diff().ne(0)).to_numpy()
            starts = np.flatnonzero(change)
            found = [link(frame.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            held = frame.iloc[starts[-1] :] if len(starts) else None
            if found:
                yield pd.concat(found, ignore_index=True)
        if held is not None and len(held):
            yield link(held)

    return run


def _link(parts: DataFrame, percent: int) -> DataFrame:
    """Exact links inside every (cluster, part) group of at most a few blocks of texts."""
    dealt = parts.repartition("cluster", "part").sortWithinPartitions("cluster", "part")
    return dealt.mapInPandas(_link_groups(percent), "cluster long, a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, block: int = BLOCK) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (whether the row is that document).

    A null, empty or blank text has no shingles and is linked with nothing. Rows that repeat a
    ``doc_id`` are answered one by one. A row without ``doc_id`` never names a group: alone it
    has a null ``component_id``, and it is kept. Links are exact; a link is missed only if its
    pair shares no band and no chain of other links, which for a pair at the threshold has a
    chance below one in a hundred thousand.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    told = scratch.save(
        docs.mapInPandas(_describe, "doc_id long, n_shingles long, node long, bands array<long>"), "documents"
    )

    band = told.where("bands is not null").select("node", F.explode("bands").alias("band"))
    near = band.select("node", F.min("node").over(Window.partitionBy("band").orderBy("node")).alias("low"))
    clusters = connected_components(near.where("node > low").select(F.col("node").alias("a"), F.col("low").alias("b")), scratch)

    nodes = told.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / block).cast("long").alias("blocks"))
    members = scratch.save(
        clusters.join(sizes, "root").join(nodes, "node").where("doc_id is not null").select(
            "doc_id", "node", F.col("root").alias("cluster"), "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")
        ),
        "members",
    )
    few = members.count() <= SMALL_ROWS
    texts = docs.join(F.broadcast(members) if few else members, "doc_id").dropDuplicates(["node"])
    wide = members.where("blocks > 1").limit(1).count() > 0
    texts = scratch.save(texts, "texts") if wide else texts

    first = F.when(F.col("block") > 0, F.array("block")).when(F.col("blocks") == 1, F.array(F.lit(0).cast("long")))
    parts = texts.select("cluster", "node", "text", F.explode(F.coalesce(first, F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1))).alias("part"))
    links = scratch.save(_link(parts, percent), "links")
    groups = connected_components(links, scratch)
    if wide:
        groups = connected_components(links.select("a", "b").union(_link_rest(texts, groups, percent, block, scratch)), scratch)

    named = nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    named = scratch.save(named, "nodes")
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = scratch.save(named.join(lowest, "root").select("node", "component_id"), "named")
    return told.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def _link_rest(texts: DataFrame, groups: DataFrame, percent: int, block: int, scratch: Scratch) -> DataFrame:
    """Links of wide clusters that comparing every block with the first one can't show.

    All sets outside a cluster's largest group are compared with every block of the cluster.
    """
    wide = texts.where("blocks > 1").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    wide = scratch.save(wide, "wide")
    counts = wide.groupBy("cluster", "root").agg(F.count("*").alias("n"))
    main = counts.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    rest = wide.groupBy("cluster").agg(F.count("*").alias("n")).join(main, "cluster")
    left = wide.join(rest, "cluster").withColumn("out", F.col("root") != F.col("main"))
    outside = left.where("out").groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("long").alias("chunks"))
    left = left.join(outside, "cluster").withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), "chunks"))
    # Part (block i, chunk j) holds the whole block i and chunk j of the sets outside the main group.
    own = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda j: F.col("block") * F.col("chunks") + j)
    sent = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: i * F.col("chunks") + F.col("chunk"))
    parts = left.select("cluster", "node", "text", F.explode(F.when(F.col("out"), F.array_union(own, sent)).otherwise(own)).alias("part"))
    return _link(parts, percent).select("a", "b")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and verdict of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
