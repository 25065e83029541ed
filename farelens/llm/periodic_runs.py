"""Repetition inside texts: stretches of words that repeat with a fixed period, such as a looping generator's output.

A run is a stretch of words that equals itself shifted by its smallest period, holds at least two periods
and a least number of words, and can't be extended. Periods are searched by octaves (1, 2-3, 4-7, ...):

1. Every text is cut into overlapping tiles, once per octave, each long enough for that octave's periods.
2. Tiles are solved on their own. A run of the octave must cross one of the tile's evenly spaced boundaries,
   so for every boundary and period the match is extended to both sides (the values of a Z-function).
3. Pieces of runs meet by text and period, and those that overlap by a period or more are one run.

Texts in which no short word run occurs twice can't hold a run and skip all of this.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from farelens.llm.scratch import Scratch
from farelens.llm.wordhash import hash_words, in_chunks, mix

LEAST_WORDS = 12
# A tile holds this many words of its own, or 8 times its octave's least period.
TILE_WORDS = 4096
RUN = "struct<start:long,length:long,period:long>"
KEY = ["doc_id", "text_hash"]
# Prime moduli and bases of the two hashes that compare word sequences.
MODULI = ((2147483629, 911382323), (2147483587, 972663749))


@lru_cache(maxsize=4)
def _powers(size: int, prime: int, base: int) -> np.ndarray:
    out = np.ones(1, dtype=np.int64)
    while len(out) < size:
        out = np.concatenate((out, out * pow(base, len(out), prime) % prime))
    return out


class Sequence:
    """A word sequence whose parts are compared without reading them again."""

    def __init__(self, words: np.ndarray):
        self.sums = []
        for prime, base in MODULI:
            power = _powers(1 << len(words).bit_length(), prime, base)
            terms = (words.astype(np.int64) + 1) * power[: len(words)] % prime
            self.sums.append((np.concatenate(([0], np.cumsum(terms) % prime)), power, prime))

    def repeats(self, start: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether words[start:start + length] occur again ``shift`` words later."""
        same = np.ones(len(start), dtype=bool)
        for total, power, prime in self.sums:
            here = (total[start + length] - total[start]) % prime
            there = (total[start + shift + length] - total[start + shift]) % prime
            same &= here * power[shift] % prime == there
        return same

    def extend(self, start: np.ndarray, shift: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``start`` on (``back``: before it) occur again ``shift`` words later, up to a limit."""
        found = np.zeros(len(start), dtype=np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            at = np.flatnonzero(found + step <= limit)
            begin = start[at] - found[at] - step if back else start[at] + found[at]
            found[at] += step * self.repeats(begin, shift[at], np.full(len(at), step))
        return found


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item repeated ``counts`` times: the item's number, and 0, 1, ... within the item."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _prime_factor(numbers: np.ndarray) -> np.ndarray:
    """The smallest prime factor of each number; 1 of 1."""
    out = numbers.copy()
    for f in range(int(np.sqrt(numbers.max(initial=1))), 1, -1):
        out[numbers % f == 0] = f
    return out


def solve_tiles(
    words: np.ndarray, first: np.ndarray, own: np.ndarray, octave: np.ndarray, least: int = LEAST_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of runs in tiles laid end to end: tile number, start and end (places in ``words``), and period.

    Tile i is words[first[i]:first[i + 1]]; its boundaries start at ``own[i]``.
    """
    low, high, least_period = first[:-1], first[1:], np.int64(1) << octave
    # A run holds a boundary in its first period; a match needs to reach only as far as the next boundaries.
    gap = np.maximum(least_period, least - 2 * least_period + 1)
    reach = np.maximum(2 * least_period, least)
    last = np.minimum(own + np.maximum(TILE_WORDS, 8 * least_period), high)
    tile, i = _spread(np.maximum(-(-(last - own) // gap), 0))
    at = own[tile] + i * gap[tile]
    boundary, i = _spread(np.clip(high[tile] - at - least_period[tile] + 1, 0, least_period[tile]))
    tile, at = tile[boundary], at[boundary]
    period = least_period[tile] + i
    after = (at + period < high[tile]) & (words[np.minimum(at + period, len(words) - 1)] == words[at])
    before = (at > low[tile]) & (words[at - 1] == words[at + period - 1])
    some = np.flatnonzero(after | before)
    tile, at, period = tile[some], at[some], period[some]

    sequence = Sequence(words)
    right = sequence.extend(at, period, np.minimum(reach[tile], high[tile] - at - period))
    left = sequence.extend(at, period, np.minimum(reach[tile], at - low[tile]), back=True)
    some = np.flatnonzero(left + right + period >= np.maximum(least, 2 * period))
    tile, period = tile[some], period[some]
    start, end = at[some] - left[some], at[some] + period + right[some]

    # A stretch that also repeats with a part of the period belongs to that shorter one.
    smallest, rest = np.ones(len(start), dtype=bool), period.copy()
    while (rest > 1).any():
        factor = _prime_factor(rest)
        part = period // factor
        smallest &= (factor == 1) | ~sequence.repeats(start, part, end - start - part)
        rest //= factor
    some = np.flatnonzero(smallest)
    some = some[np.lexsort((start[some], period[some], tile[some]))]
    tile, start, end, period = tile[some], start[some], end[some], period[some]

    # Neighbouring pieces of one run are joined here already.
    if not len(start):
        return tile, start, end, period
    new = (np.diff(tile) != 0) | (np.diff(period) != 0) | (start[1:] > end[:-1] - period[1:])
    heads = np.concatenate(([0], np.flatnonzero(new) + 1))
    return tile[heads], start[heads], np.maximum.reduceat(end, heads), period[heads]


def _code_words(least: int):
    """Count the words of every text, and number them in texts where a run of words occurs twice."""
    shared = -(-least // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_chunks(texts):
                found = hash_words(texts[a:b], lower=False)
                counts = np.diff(found.first)
                owner, _ = _spread(counts)
                whole = np.flatnonzero(np.arange(len(owner)) + shared <= found.first[1:][owner])
                runs = mix(found.run_hashes(shared)[whole] + mix(owner[whole].astype(np.uint64)))
                order = np.argsort(runs)
                twice = order[1:][runs[order[1:]] == runs[order[:-1]]]
                suspect = np.zeros(len(counts), dtype=bool)
                suspect[owner[whole[twice]]] = True
                codes = np.unique(found.words[suspect[owner]], return_inverse=True)[1].astype(np.int32)
                offsets = np.concatenate(([0], np.cumsum(np.where(suspect, counts, 0)))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes), mask=pa.array(~suspect))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(counts, pa.int64()), lists],
                    ["doc_id", "text", "n_words", "codes"],
                )

    return run


def _solve(least: int, limit: int = 1 << 19):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("words")).to_numpy()
            group = np.cumsum(sizes) // limit
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)] if len(sizes) else []
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                first = np.concatenate(([0], np.cumsum(sizes[a:b]))).astype(np.int64)
                at, own = part.column("at").to_numpy(), part.column("own").to_numpy()
                words = part.column("words").flatten().to_numpy()
                tile, start, end, period = solve_tiles(words, first, first[:-1] + own - at, part.column("octave").to_numpy(), least)
                move = at[tile] - first[tile]
                keys = part.select(KEY).take(pa.array(tile))
                columns = [*keys.columns, pa.array(period), pa.array(start + move), pa.array(end + move)]
                yield pa.RecordBatch.from_arrays(columns, [*KEY, "period", "start", "end"])

    return run


def cut_tiles(coded: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Overlapping tiles of every word sequence in ``codes``, for each octave of periods that fits in it twice.

    ``at`` is the place of the tile's first word, ``own`` that of the first word no earlier tile owns.
    """
    size, period = F.size("codes").cast("long"), F.expr("shiftleft(1L, octave)")
    octaves = coded.select(*KEY, "codes", F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 2)).alias("octave"))
    places = F.sequence(F.lit(0).cast("long"), size - 1, F.greatest(F.lit(TILE_WORDS), 8 * period))
    reach = F.greatest(2 * period, F.lit(least))
    at = F.greatest(F.col("own") - reach, F.lit(0))
    end = F.col("own") + F.greatest(F.lit(TILE_WORDS), 8 * period) + 2 * period + reach
    tiles = octaves.select("*", F.explode(places).alias("own"))
    words = F.slice("codes", (at + 1).cast("int"), (F.least(end, size) - at).cast("int"))
    return tiles.select(*KEY, "octave", "own", at.alias("at"), words.alias("words"))


def stitch_runs(pieces: DataFrame) -> DataFrame:
    """Whole runs from pieces: those of one text and period that overlap by a period or more are one run."""
    together = Window.partitionBy(*KEY, "period").orderBy("start", "end")
    reached = F.max("end").over(together.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    numbered = pieces.withColumn("opens", opens).withColumn("run", F.sum("opens").over(together))
    return numbered.groupBy(*KEY, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


@F.arrow_udf(StringType())
def _drop_repeats(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, found in batches:
        kept = []
        for text, runs in zip(texts, found):
            words = text.as_py().encode().split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            start, length, period = (runs.values.field(f).to_numpy() for f in ("start", "length", "period"))
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept.append(b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]).decode())
        yield pa.array(kept, pa.string())


def collapse_repetition(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find all runs of at least ``least`` words, and drop every word that repeats an earlier one of its run.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (start in words, length and period, by
    start, then period) and ``kept``, the words left, joined by blanks. Null and blank texts have no words and
    no runs. Rows may repeat, and may lack ``doc_id``.
    """
    scratch = Scratch(docs.sparkSession, "periodic-runs")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = scratch.save(texts.mapInArrow(_code_words(least), "doc_id long, text string, n_words long, codes array<int>"), "coded")
    no_runs = F.array().cast(f"array<{RUN}>")
    blanks = r"[\x20\x09-\x0D]+"
    plain = coded.where("codes is null").select(
        "doc_id", "n_words", no_runs.alias("runs"), F.trim(F.regexp_replace("text", blanks, " ")).alias("kept")
    )

    # Equal texts have equal runs, so rows that lack an id can share one.
    suspect = coded.where("codes is not null").select(
        F.col("doc_id").alias("id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text", "n_words", "codes"
    )
    pieces = cut_tiles(suspect, least).mapInArrow(_solve(least), "doc_id long, text_hash long, period long, start long, end long")
    by_place = F.array_sort(F.collect_list(F.struct("start", "period", "end")))
    runs = stitch_runs(pieces).groupBy(*KEY).agg(
        F.transform(by_place, lambda r: F.struct(r["start"], (r["end"] - r["start"]).alias("length"), r["period"])).alias("runs")
    )
    # The hint keeps the plan, and so its use of disk, alike at every size.
    joined = suspect.drop("codes").join(runs.hint("merge"), KEY, "left").withColumn("runs", F.coalesce("runs", no_runs))
    return plain.unionByName(
        joined.select(F.col("id").alias("doc_id"), "n_words", "runs", _drop_repeats("text", "runs").alias("kept"))
    )


def join_runs(runs: Column) -> Column:
    """Runs as lines of start, length and period."""
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")


def longest_run(runs: Column) -> Column:
    """The run with most words, of these the first with the smallest period; null if there is none."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("rank"), r["start"], r["period"], r["length"]))
    return F.try_element_at(F.array_sort(ranked), F.lit(1))


def describe_repetition(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the words left, for every document."""
    found = collapse_repetition(docs).withColumn("top", longest_run(F.col("runs")))
    start, length, period = (F.col(f"top.{name}") for name in ("start", "length", "period"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(join_runs(F.col("runs")), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
