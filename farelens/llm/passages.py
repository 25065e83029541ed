"""Removal of long passages that another document holds already.

A passage is repeated where a window of 50 consecutive words also starts in a document with a
smaller id. Comparing all windows would shuffle one row per word, so windows are first told apart
by an anchor: the smallest hash among the short word runs inside the window, which equal windows
share. Neighbouring windows with one anchor form a segment, about one per 20 words.

1. Copies of a whole segment are reduced to the one in the smallest document. The others are repeated.
2. Segments that differ but share an anchor may be equal in part. Each anchor belongs to a shard, and
   every shard builds a compressed full-text index of its segments. A backward search finds, for every
   segment, the longest stretches that a smaller document holds, and so the part to remove.
3. An anchor with more text than a shard should hold, as of a line that most documents have, gets no
   index: its windows are hashed one by one and compared by a grouped minimum over ids.

A passage that a third of all documents share is thus reduced before it is shuffled, and no task holds
all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.fm_index import SEPARATOR, repeated_parts
from farelens.llm.scratch import Scratch
from farelens.llm.wordhash import Words, hash_words, in_chunks
from farelens.operators.joins import fits_broadcast

WINDOW = 50
ANCHOR = 10
# Ids of documents with repeated parts, of which up to this many are broadcast.
BROADCAST_IDS = 2_000_000
# Windows of one anchor that an index takes, and windows that a shard holds on average.
ANCHOR_WINDOWS = 50_000
SHARD_WINDOWS = 100_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours; shorter at the end."""
    n, have = len(values), 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values, np.concatenate((values[step:], values[n - step :]))[:n])
        have += step
    return values


def segments(words: Words, window: int, anchor: int) -> pd.DataFrame:
    """Runs of windows with one anchor: text number, first window, number of windows, anchor and content hash."""
    n = len(words.words)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.flatnonzero(np.arange(n) + window <= words.first[1:][text]) if n else np.arange(0)
    if not len(starts):
        return pd.DataFrame({"text": [], "start": [], "windows": [], "anchor": [], "content": []}, dtype="int64")
    least = _sliding_min(words.run_hashes(anchor), window - anchor + 1)[starts]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (text[starts[1:]] != text[starts[:-1]])))
    first = np.flatnonzero(new)
    count = np.diff(np.concatenate((first, [len(starts)])))
    begin = starts[first]
    return pd.DataFrame(
        {
            "text": text[begin],
            "start": begin - words.first[text[begin]],
            "windows": count,
            "anchor": least[first].view(np.int64),
            "content": words.spans(begin, begin + count - 1 + window).view(np.int64),
        }
    )


def _cut(window: int, anchor: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            texts, ids = frame["text"].tolist(), frame["doc_id"].to_numpy()
            for a, b in in_chunks(texts):
                found = segments(hash_words(texts[a:b], lower=False), window, anchor)
                yield found.assign(doc_id=ids[a:b][found["text"].to_numpy()]).drop(columns="text")

    return run


def _window_hashes(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for doc_id, text, parts in zip(frame["doc_id"], frame["text"], frame["parts"]):
                w = hash_words([text], lower=False)
                at = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in parts])
                yield pd.DataFrame({"doc_id": doc_id, "start": at, "content": w.spans(at, at + window).view(np.int64)})

    return run


def _pieces(window: int):
    """Text of the listed segments, in pieces of at most ``window`` windows, so that all windows of a piece overlap."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for doc_id, text, parts in zip(frame["doc_id"], frame["text"], frame["parts"]):
                w = hash_words([text], lower=False)
                rows = [
                    (p["anchor"], start, min(window, p["start"] + p["windows"] - start))
                    for p in parts
                    for start in range(p["start"], p["start"] + p["windows"], window)
                ]
                piece = [w.data[w.start[s] : w.end[s + n + window - 2]].decode("utf-8", "replace") for _, s, n in rows]
                yield pd.DataFrame(rows, columns=["anchor", "start", "windows"]).assign(doc_id=doc_id, piece=piece)

    return run


def _search_shard(window: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        w = hash_words(shard["piece"].tolist(), lower=False)
        length = np.diff(w.first)
        piece = np.repeat(np.arange(len(shard)), length)
        text = np.full(len(w.words) + len(shard), SEPARATOR)
        text[np.arange(len(w.words)) + piece] = np.unique(w.words, return_inverse=True)[1] + 1
        owner = np.repeat(np.unique(shard["doc_id"], return_inverse=True)[1].astype(np.int32), length + 1)
        first, last = repeated_parts(text, owner, w.first[:-1] + np.arange(len(shard)), shard["windows"].to_numpy(), window)
        found = pd.DataFrame({"doc_id": shard["doc_id"], "start": shard["start"] + first, "end": shard["start"] + last + window})
        return found[first >= 0]

    return run


def _batched(run, rows: int = 200_000):
    """Join the small frames that a function yields into larger ones."""

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in run(batches):
            held.append(frame)
            size += len(frame)
            if size >= rows:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return joined


def _split_by_lists(docs: DataFrame, lists: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The documents in ``lists``, joined with its lists, and all others.

    Ids of up to ``limit`` documents are broadcast, so that only texts that have a list are shuffled. The merge
    hint keeps the plan, and so its use of disk, alike at every size.
    """
    ids = lists.select("doc_id")
    ids = F.broadcast(ids) if fits_broadcast(ids, limit) else ids
    return docs.join(ids, "doc_id", "left_semi").join(lists.hint("merge"), "doc_id"), docs.join(ids, "doc_id", "left_anti")


def repeated_passages(
    docs: DataFrame, window: int = WINDOW, limit: int = BROADCAST_IDS, anchor_windows: int = ANCHOR_WINDOWS
) -> DataFrame:
    """Word ranges of every document that a smaller document holds too.

    Returns ``doc_id`` and ``ranges``, an array of (start, end) in words, end exclusive and possibly
    overlapping, for documents that have any. Rows without ``doc_id`` take no part. Rows of one
    ``doc_id`` don't repeat one another. Ids of up to ``limit`` documents are broadcast. Anchors with more
    than ``anchor_windows`` windows are compared window by window instead of through an index.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    cut = scratch.save(
        docs.mapInPandas(_cut(window, min(ANCHOR, window)), "start int, windows int, anchor long, content long, doc_id long"), "segments"
    )
    firsts = cut.groupBy("content", "anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("windows").alias("size"))
    firsts = scratch.save(firsts, "firsts")
    shared = firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("size").alias("size")).where("n > 1")
    shared = shared.select("anchor", F.when(F.col("size") > anchor_windows, "windows").otherwise("index").alias("by"))
    told = firsts.join(shared, "anchor", "left").where("by is not null or first < last")
    told = scratch.save(told.select("content", "first", "by"), "told")
    marks = scratch.save(cut.join(told, "content").where("doc_id > first or by is not null"), "marks")
    whole = marks.where("doc_id > first").select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + window).alias("end"))

    different = marks.where("doc_id = first and by is not null")
    part = different.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows", "anchor", "by")).alias("parts"))
    part = scratch.save(part, "parts")
    texts, _ = _split_by_lists(docs, part, limit)

    def having(by: str) -> DataFrame:
        return texts.withColumn("parts", F.filter("parts", lambda p: p["by"] == by)).where("size(parts) > 0")

    n_shards = 1 + (different.where("by = 'index'").agg(F.sum("windows")).first()[0] or 0) // SHARD_WINDOWS
    pieces = having("index").mapInPandas(_batched(_pieces(window), 10_000), "anchor long, start int, windows int, doc_id long, piece string")
    indexed = pieces.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard")).applyInPandas(
        _search_shard(window), "doc_id long, start int, end int"
    )

    single = scratch.save(having("windows").mapInPandas(_batched(_window_hashes(window)), "doc_id long, start int, content long"), "windows")
    again = single.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    again = scratch.save(again.select("content", "first"), "repeated")
    some = single.join(again, "content").where("doc_id > first").select("doc_id", "start", (F.col("start") + window).alias("end"))

    found = whole.union(indexed).union(some).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return scratch.save(found, "ranges")


def _keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        texts = frame["text"].tolist()
        for a, b in in_chunks(texts, 1 << 22):
            rows = []
            for text, ranges in zip(texts[a:b], frame["ranges"].iloc[a:b]):
                words = (text or "").encode("utf-8", "replace").split()
                total = len(words)
                if ranges is not None:
                    change = np.zeros(total + 1, dtype=np.int32)
                    np.add.at(change, [r["start"] for r in ranges], 1)
                    np.add.at(change, [r["end"] for r in ranges], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((total, total - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"]).assign(doc_id=frame["doc_id"].to_numpy()[a:b])


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, limit: int = BROADCAST_IDS, anchor_windows: int = ANCHOR_WINDOWS
) -> DataFrame:
    """Drop every word covered by a repeated window, judged on the texts as given.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words
    left, joined by blanks). Null and blank texts have no words; texts shorter than a window and rows
    without ``doc_id`` lose none.
    """
    ranges = repeated_passages(docs, window, limit, anchor_windows)
    some, rest = _split_by_lists(docs.select("doc_id", "text"), ranges, limit)
    marked = some.unionByName(rest.withColumn("ranges", F.lit(None)))
    return marked.mapInPandas(_keep, "n_words long, n_removed long, kept string, doc_id long")


def clean_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
