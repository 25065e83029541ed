"""Exact percentiles of many groups and columns at once.

``percentile`` keeps all different values of a group in one task, which a continuous column or a hot group
exceeds. Here values are counted first and cut into ranges that hold about as many values each; ranks follow
from running counts inside a range and the totals of the ranges below it, so no task sees a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Ranges of values that a column is cut into.
RANGES = 256


def grouped_percentiles(df: DataFrame, by: Sequence[str], columns: Sequence[str], ps: Sequence[float], ranges: int = RANGES) -> DataFrame:
    """Percentiles with linear interpolation between order statistics, for every group and column.

    Returns the columns ``by``, ``measure`` (a column's name), ``n`` (its values) and ``percentiles``, an array
    in the order of ``ps``. Nulls and NaN don't count; a group without values of a column has no row for it.
    Rows with a null in ``by`` form groups too.
    """
    each = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns])
    values = df.select(*by, F.inline(each)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    shares = [i / ranges for i in range(1, ranges)]
    sketch = df.agg(*[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None)), shares, 20 * ranges) for c in columns]).first()
    edges = F.create_map(
        *[x for c, cuts in zip(columns, sketch) for x in (F.lit(c), F.lit(sorted(set(cuts or []))).cast("array<double>"))]
    )
    place = F.size(F.filter(edges[F.col("measure")], lambda edge: edge < F.col("value")))
    keys = [*by, "measure"]
    counts = values.groupBy(*keys, place.alias("range"), "value").agg(F.count("*").alias("copies"))

    in_range = Window.partitionBy(*keys, "range")
    upto = F.sum("copies").over(in_range.orderBy("value"))
    counts = counts.withColumn("upto", upto)
    totals = counts.groupBy(*keys, "range").agg(F.sum("copies").alias("held"))
    group = Window.partitionBy(*keys)
    totals = totals.select(
        *keys, "range", (F.sum("held").over(group.orderBy("range")) - F.col("held")).alias("below"), F.sum("held").over(group).alias("n")
    )
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in (*keys, "range")]
    ranked = counts.alias("c").join(totals.alias("t"), same).select(
        *[f"c.{k}" for k in keys], "value", "n", (F.col("below") + F.col("upto")).alias("end"), "copies"
    )

    def holds(rank: Column) -> Column:
        return (rank < F.col("end")) & (rank >= F.col("end") - F.col("copies"))

    wanted = [((F.col("n") - 1) * F.lit(float(p))) for p in ps]
    low = [F.max(F.when(holds(F.floor(h)), F.col("value"))) for h in wanted]
    high = [F.max(F.when(holds(F.ceil(h)), F.col("value"))) for h in wanted]
    needed = F.lit(False)
    for h in wanted:
        needed = needed | holds(F.floor(h)) | holds(F.ceil(h))
    found = ranked.where(needed).groupBy(*keys, "n").agg(F.array(*low).alias("low"), F.array(*high).alias("high"))
    between = [F.col("low")[i] + (h - F.floor(h)) * (F.col("high")[i] - F.col("low")[i]) for i, h in enumerate(wanted)]
    return found.select(*keys, "n", F.array(*between).alias("percentiles"))
