"""What was known at a moment: counts and means of the events of the time before it.

A window over each key's whole history would put a busy key into one task. The time is cut into hours
instead. An interval of whole hours starts as far into its first hour as it ends in its last one, so it
consists of three parts: the end of its first hour, the whole hours between, and the start of its last
hour. The first and the last part are found inside single hours of a key, the middle from hourly totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def trailing_means(moments: DataFrame, events: DataFrame, keys: Sequence[str], hours: int) -> DataFrame:
    """For every row of ``moments``, the events with its keys in the ``hours`` hours before it.

    Both tables have the ``keys`` and ``at`` (wall-clock microseconds), ``events`` also ``value``; no event
    has a null. An event counts if it lies before the moment by at most ``hours`` hours, both limits exact.
    Returns ``moments`` with ``n`` and ``mean``; without events, or with a null in the keys or ``at``, they
    are 0 and null.
    """
    later = events.withColumn("at", F.col("at") + hours * HOUR)
    rows = (
        moments.withColumn("_kind", F.lit("moment"))
        .unionByName(events.select(*keys, "at", "value", F.lit("event").alias("_kind")), allowMissingColumns=True)
        .unionByName(later.select(*keys, "at", "value", F.lit("shifted").alias("_kind")), allowMissingColumns=True)
        .withColumn("_hour", F.floor(F.col("at") / HOUR))
    )

    def count_and_sum(kind: str):
        chosen = F.when(F.col("_kind") == kind, F.col("value"))
        return F.count(chosen), F.sum(chosen)

    hour = Window.partitionBy(*keys, "_hour")
    parts = {
        # Events of the moment's own hour that lie before it.
        "last": ("event", hour.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)),
        # Events of the first hour, moved into the moment's own, from the start of the interval on.
        "first": ("shifted", hour.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    }
    for name, (kind, window) in parts.items():
        n, total = count_and_sum(kind)
        rows = rows.withColumn(f"_n_{name}", n.over(window)).withColumn(f"_sum_{name}", total.over(window))

    n, total = count_and_sum("event")
    between = Window.partitionBy(*keys).orderBy("_hour").rangeBetween(1 - hours, -1)
    hourly = rows.select(*keys, "_hour", "_kind", "value").groupBy(*keys, "_hour").agg(n.alias("_n"), total.alias("_sum"))
    hourly = hourly.select(*keys, "_hour", F.sum("_n").over(between).alias("_n_mid"), F.sum("_sum").over(between).alias("_sum_mid"))

    found = rows.where("_kind = 'moment'").join(hourly, [*keys, "_hour"], "left")

    def added(what: str):
        return sum((F.coalesce(f"_{what}_{part}", F.lit(0)) for part in ("mid", "last")), F.coalesce(f"_{what}_first", F.lit(0)))

    return found.select(*moments.columns, added("n").alias("n"), F.when(added("n") > 0, added("sum") / added("n")).alias("mean"))
