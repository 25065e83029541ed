"""Data-quality checks, column profiles and type narrowing for raw trip deliveries.

All checks of a suite are evaluated in a single aggregate (one scan, one
partial aggregate per task), optionally grouped by delivery month, and then
turned into one report row per check with ``inline``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.sources.tables import DROPOFF, PICKUP


@dataclass(frozen=True)
class Check:
    """One rule: rows where ``violated`` is true break it.

    ``kind`` decides how the rate is read: for 'not_null' and 'between' the
    observed value is the pass rate and must reach ``threshold``; for
    'pair_order' and 'cash_tip' it is the violation rate and must not exceed it.
    """

    name: str
    column: str
    kind: str
    violated: Column
    threshold: float


def not_null_check(col: str, mostly: float = 1.0) -> Check:
    return Check("not_null", col, "pass_rate", F.col(col).isNull(), mostly)


def between_check(col: str, lo=None, hi=None, mostly: float = 1.0) -> Check:
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (F.col(col) >= lo)
    if hi is not None:
        ok = ok & (F.col(col) <= hi)
    return Check("between", col, "pass_rate", ~F.coalesce(ok, F.lit(False)), mostly)


def pair_order_check(before: str, after: str) -> Check:
    return Check("pair_order", f"{before}, {after}", "violation_rate", F.coalesce(F.col(after) < F.col(before), F.lit(False)), 0.0)


def cash_tip_check(max_rate: float = 0.005) -> Check:
    bad = F.coalesce((F.col("payment_type") == 2) & (F.col("tip_amount") > 0), F.lit(False))
    return Check("cash_tip", "payment_type, tip_amount", "violation_rate", bad, max_rate)


def trip_checks() -> list[Check]:
    """The twelve checks of the trip suite."""
    return [
        not_null_check(PICKUP),
        not_null_check(DROPOFF),
        pair_order_check(PICKUP, DROPOFF),
        not_null_check("PULocationID"),
        between_check("PULocationID", 1, 265),
        not_null_check("DOLocationID"),
        between_check("DOLocationID", 1, 265),
        between_check("trip_distance", 0.0),
        cash_tip_check(),
        not_null_check("total_amount"),
        between_check("total_amount", 0.0),
        between_check("fare_amount", 3.0, mostly=0.95),
    ]


def check_struct(c: Check, n: Column, violations: Column) -> Column:
    rate = F.try_divide(violations.cast("double"), n.cast("double"))
    if c.kind == "pass_rate":
        observed = F.lit(1.0) - rate
        passed = observed >= F.lit(c.threshold)
    elif c.name == "pair_order":
        observed = rate
        passed = violations == 0
    else:
        observed = rate
        passed = observed <= F.lit(c.threshold)
    return F.struct(
        F.lit(c.name).alias("name"),
        F.lit(c.column).alias("column"),
        violations.alias("violations"),
        observed.alias("observed"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
        F.lit(float(c.threshold)).alias("threshold"),
    )


def run_checks(df: DataFrame, checks: list[Check] | None = None, group: str | None = None, overall: bool = False) -> DataFrame:
    """Evaluate every check in one aggregate; one row per (group,) check.

    Columns: [group,] name, column, violations, observed, passed, threshold.
    With ``overall`` a final row named 'all' passes when every check passes.
    """
    checks = trip_checks() if checks is None else checks
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(c.violated).alias(f"_v{i}") for i, c in enumerate(checks)]
    grouped = df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)
    structs = [check_struct(c, F.col("_n"), F.col(f"_v{i}")) for i, c in enumerate(checks)]
    if overall:
        every = F.lit(True)
        for st in structs:
            every = every & st["passed"]
        structs.append(
            F.struct(
                F.lit("all").alias("name"),
                F.lit(None).cast("string").alias("column"),
                F.lit(None).cast("bigint").alias("violations"),
                F.lit(None).cast("double").alias("observed"),
                every.alias("passed"),
                F.lit(None).cast("double").alias("threshold"),
            )
        )
    keys = [group] if group else []
    return grouped.select(*keys, F.inline(F.array(*structs)))


def validation_report(df: DataFrame, checks: list[Check] | None = None) -> DataFrame:
    """Suite report: one row per check plus a final 'all' row that passes when every check does.

    Failures are reported as rows; nothing here raises on a failed check.
    """
    return run_checks(df, checks, overall=True).select("name", "column", "passed", "observed", "threshold")


def monthly_quality(df: DataFrame, month_col: str = "source_month") -> DataFrame:
    """The suite per delivery month, in one grouped pass."""
    return run_checks(df, group=month_col).select(month_col, "name", "column", "violations", "observed", "passed")


def numeric_columns(df: DataFrame, exclude=("trip_id",)) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType))
        and f.name not in exclude
    ]


def profile_columns(df: DataFrame, exclude=("trip_id",)) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column, in one aggregate."""
    cols = numeric_columns(df, exclude)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__q")[0].alias("p25"),
                F.col(f"{c}__q")[1].alias("p50"),
                F.col(f"{c}__q")[2].alias("p75"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return row.select(F.inline(items))


# Integer types tried in order when narrowing, with their inclusive ranges.
INTEGER_WIDTHS = (("tinyint", -(2**7), 2**7 - 1), ("smallint", -(2**15), 2**15 - 1), ("int", -(2**31), 2**31 - 1))


def narrow_types(df: DataFrame) -> DataFrame:
    """For each column, the smallest type that holds its values: one min/max aggregate.

    Long columns take the first integer width whose range holds their
    non-null extremes (an all-null column stays bigint); doubles become float;
    other types are kept.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType))]
    aggs = [F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in numeric]
    aggs += [F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in numeric]
    row = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    items = []
    for f in fields:
        orig = f.dataType.simpleString()
        if f.name in numeric:
            lo, hi = F.col(f"{f.name}__min"), F.col(f"{f.name}__max")
            if isinstance(f.dataType, (T.LongType, T.IntegerType)):
                narrowed = F.when(lo.isNull(), F.lit("bigint"))
                for name, a, b in INTEGER_WIDTHS:
                    narrowed = narrowed.when((lo >= a) & (hi <= b), F.lit(name))
                narrowed = narrowed.otherwise(F.lit("bigint"))
            else:
                narrowed = F.lit("float")
        else:
            lo = hi = F.lit(None).cast("double")
            narrowed = F.lit(orig)
        items.append(
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(orig).alias("original_type"),
                narrowed.alias("narrowed_type"),
                lo.alias("min_value"),
                hi.alias("max_value"),
            )
        )
    return row.select(F.inline(F.array(*items)))


def apply_narrow_types(df: DataFrame, report: DataFrame) -> DataFrame:
    """Cast the columns of ``df`` to the narrowed types of a ``narrow_types`` report."""
    types = {r["column"]: r["narrowed_type"] for r in report.collect()}
    return df.select(*[F.col(c).cast(types.get(c, df.schema[c].dataType.simpleString())).alias(c) for c in df.columns])


# Columns a trip table must carry, checked by name (case-sensitive).
SCHEMA_REQUIRED = (
    PICKUP, DROPOFF, "trip_distance", "PULocationID", "DOLocationID",
    "total_amount", "tip_amount", "fare_amount", "payment_type", "RatecodeID",
)


def schema_checks(schema: T.StructType, required=SCHEMA_REQUIRED, time_columns=(PICKUP, DROPOFF)) -> list[tuple]:
    """Rows (name, column, passed, detail) checking required columns and timestamp types."""
    present = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in required if c not in present]
    rows = [("required_columns", None, not missing, ",".join(missing))]
    for c in time_columns:
        t = present.get(c)
        ok = isinstance(t, (T.TimestampType, T.TimestampNTZType))
        rows.append(("is_timestamp", c, ok, t.simpleString() if t is not None else "missing"))
    return rows


def row_count_check(df: DataFrame, group: str = "source_month", min_rows: int = 1, max_rows: int | None = None) -> DataFrame:
    """Rows per group and whether the count lies within inclusive bounds."""
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("row_count"))
    ok = F.col("row_count") >= min_rows
    if max_rows is not None:
        ok = ok & (F.col("row_count") <= max_rows)
    return counts.select(group, "row_count", ok.alias("passed"))
