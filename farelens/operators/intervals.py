"""Ranges that hold a measure for a chosen share of rows.

Percentiles of the measure within bands of a known column give a first range per band. Later rows, which took
no part in that, show how far it must be moved: their own percentiles, relative to the first range, become two
factors. So the ranges hold their share even after prices have changed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.ranks import grouped_percentiles

BANDS = 40
RANGE_SCHEMA = "above double, low double, high double"


def add_ranges(df: DataFrame, ranges: DataFrame, by: str, floor: float) -> DataFrame:
    """Add ``low`` and ``high`` of each row's band, not below ``floor``; null where ``by`` is null or no range is known.

    ``ranges`` has at most one row per band, as ``learn_ranges`` returns them.
    """
    bands = ranges.orderBy("above").collect()
    edges = F.array(*[F.lit(r["above"]) for r in bands]).cast("array<double>")
    place = F.size(F.filter(edges, lambda edge: edge < F.col(by).cast("double")))

    def bound(name: str):
        return F.try_element_at(F.array(*[F.lit(r[name]) for r in bands]).cast("array<double>"), F.nullif(place, F.lit(0)))

    known = df.withColumn("low", bound("low")).withColumn("high", bound("high"))
    return known.withColumns({c: F.when(F.col("low").isNotNull() & F.col(by).isNotNull(), F.greatest(c, F.lit(floor))) for c in ("low", "high")})


def learn_ranges(train: DataFrame, recent: DataFrame, measure: str, by: str, coverage: float = 0.9, bands: int = BANDS) -> DataFrame:
    """One range of a positive ``measure`` per band of ``by``: ``above`` (the band's lower limit, exclusive), ``low``, ``high``.

    Bands hold about as many ``train`` rows each. ``recent`` rows move the ranges so that they hold the share
    ``coverage`` of them; without such rows they stay as learned. An empty ``train`` gives no ranges.
    """
    spark, tail = train.sparkSession, (1 - coverage) / 2
    train = train.where(F.col(by).isNotNull())
    cuts = train.agg(F.percentile_approx(F.col(by).cast("double"), [i / bands for i in range(1, bands)], 100 * bands)).first()[0]
    edges = [-math.inf, *sorted(set(cuts or []))]
    place = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda edge: edge < F.col(by).cast("double")))
    found = grouped_percentiles(train.withColumn("band", place), ["band"], [measure], [tail, 1 - tail]).collect()
    first = spark.createDataFrame([(edges[r["band"] - 1], *r["percentiles"]) for r in found], RANGE_SCHEMA)

    moved = add_ranges(recent, first, by, 0.0).select((F.col(measure) / F.col("low")).alias("low"), (F.col(measure) / F.col("high")).alias("high"))
    factors = {r["measure"]: r["percentiles"] for r in grouped_percentiles(moved, [], ["low", "high"], [tail, 1 - tail]).collect()}
    down, up = (factors["low"][0], factors["high"][1]) if factors else (1.0, 1.0)
    low, high = F.col("low") * down, F.col("high") * up
    return first.select("above", F.least(low, high).alias("low"), F.greatest(low, high).alias("high"))
