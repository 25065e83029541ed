"""Statistics shared by reports, evaluation and drift: histograms, quantiles, error metrics.

Histograms are computed in two cheap passes: one aggregate for each group's
range, then one grouped count of bin indexes. Empty bins are restored by
joining the counts onto the full grid of groups and bins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.ranks import RANGES, grouped_percentiles
from farelens.session import work_root

# Group ranges up to this many are broadcast; more are joined by a shuffle.
LOCAL_GROUPS = 10_000


def computed_once(df: DataFrame) -> DataFrame:
    """The table, written to the shared checkpoint folder, for jobs that read it several times."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fare_label(total: str = "total_amount", tip: str = "tip_amount") -> Column:
    """The fare without tip: the modelling label."""
    return F.col(total) - F.col(tip)


def exact_percentile(col, p) -> Column:
    """Percentile with linear interpolation between order statistics (numpy's default)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c, F.lit(p) if not isinstance(p, (list, tuple)) else F.array(*[F.lit(float(x)) for x in p]))


def exact_quantiles(df: DataFrame, col: str, ps, cuts: int = RANGES) -> list:
    """Exact percentiles of one column (linear interpolation), for any number of rows.

    All of them are found in two passes, see ``grouped_percentiles``. Nulls and NaN are ignored. Returns
    floats in the order of ``ps`` (``None`` everywhere when no value remains).
    """
    single = not isinstance(ps, (list, tuple))
    wanted = [ps] if single else list(ps)
    values = df.select(F.col(col).cast("double").alias("value")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = grouped_percentiles(values, [], ["value"], wanted, cuts).first()
    finally:
        values.unpersist()
    found = row["percentiles"] if row else [None] * len(wanted)
    return found[0] if single else found


def median(col) -> Column:
    return exact_percentile(col, 0.5)


def _bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.when(width > 0, F.least(F.greatest(raw, F.lit(1)), F.lit(bins))).otherwise(F.lit(1))


def histogram(
    df: DataFrame,
    value: str,
    bins: int,
    group: str | None = None,
    shared_range: bool = False,
    fixed_range: tuple[float, float] | None = None,
    outside: str = "clamp",
    max_local: int = LOCAL_GROUPS,
) -> DataFrame:
    """Equal-width histogram of ``value``, optionally per ``group``.

    Bins split [lo, hi] into ``bins`` equal widths; bin k is [lo_k, hi_k) and
    the maximum falls in the last bin. The range is each group's own
    [min, max] unless ``shared_range`` (one range over all rows) or
    ``fixed_range`` is given. With ``outside='drop'`` values outside a fixed
    range fall in no bin. When a range is empty (min = max) there is one bin
    holding all rows, with null density.

    Returns ``[group,] bin, lo, hi, trips, density`` with empty bins included;
    density is trips / (group rows x bin width).
    """
    spark = df.sparkSession
    gcol = F.col(group) if group else F.lit("")
    data = df.select(gcol.alias("_g"), F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = data.groupBy("_g").agg(F.min("_x").alias("mn"), F.max("_x").alias("mx"), F.count(F.lit(1)).alias("_n"))
    rows = stats.limit(max_local + 1).collect()
    few = len(rows) <= max_local
    if few:
        stats = F.broadcast(spark.createDataFrame(rows, stats.schema))
    else:
        work_root(spark)
        stats = stats.checkpoint(eager=True)
    lo, hi = F.col("mn"), F.col("mx")
    if fixed_range is not None:
        lo, hi = F.lit(float(fixed_range[0])), F.lit(float(fixed_range[1]))
    elif shared_range or not group:
        low, high = (stats.agg(F.min("mn"), F.max("mx")).first())
        lo, hi = F.lit(low).cast("double"), F.lit(high).cast("double")
    width = F.when(hi > lo, (hi - lo) / bins).otherwise(0.0)
    ranges = stats.select("_g", "_n", lo.alias("_lo"), hi.alias("_hi"), width.alias("_w"))
    k = F.col("bin")
    grid = ranges.select("*", F.explode(F.sequence(F.lit(1), F.when(F.col("_w") > 0, bins).otherwise(1))).alias("bin")).select(
        "_g", "_n", "_w", "bin", (F.col("_lo") + (k - 1) * F.col("_w")).alias("lo"),
        F.when(F.col("_w") > 0, F.col("_lo") + k * F.col("_w")).otherwise(F.col("_hi")).alias("hi"),
    )
    binned = data.join(ranges, "_g")
    if outside == "drop":
        binned = binned.where((F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))
    counts = binned.groupBy("_g", _bin_index(F.col("_x"), F.col("_lo"), F.col("_w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    out = (
        grid.join(counts, ["_g", "bin"], "left")
        .withColumn("trips", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint"))
        .withColumn("density", F.when(F.col("_w") > 0, F.col("trips") / (F.col("_n") * F.col("_w"))).cast("double"))
    )
    cols = ([F.col("_g").alias(group)] if group else []) + ["bin", "lo", "hi", "trips", "density"]
    return out.select(*cols)


def regression_metric_aggs(label: str = "label", prediction: str = "prediction", decimals: int | None = 4) -> list[Column]:
    """n, rmse, mae and mape (percent, labels >= 1 only) as aggregate columns."""
    err = F.col(prediction) - F.col(label)
    ape = F.when(F.col(label) >= 1, F.abs(err) / F.col(label))
    measures = {
        "rmse": F.sqrt(F.avg(err * err)),
        "mae": F.avg(F.abs(err)),
        "mape": F.lit(100.0) * F.avg(ape),
    }
    if decimals is not None:
        measures = {k: F.round(v, decimals) for k, v in measures.items()}
    return [F.count(F.lit(1)).alias("n")] + [v.alias(k) for k, v in measures.items()]
