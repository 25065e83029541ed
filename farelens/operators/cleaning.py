"""Trip cleaning in training and inference mode, the cleaning funnel, and monitoring prep.

Training mode keeps a trip only when its critical values are present and its
times, distance and money are plausible. Inference mode keeps every trip and
only fills defaults, so that every request gets a prediction or a counted
refusal. Exact re-sent copies of a record share its ``trip_id`` and are kept
once in both modes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from farelens.sources.tables import DROPOFF, PICKUP

# Columns kept by cleaning, in output order.
CLEAN_COLUMNS = (
    "trip_id",
    PICKUP,
    DROPOFF,
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "RatecodeID",
    "payment_type",
    "fare_amount",
    "total_amount",
    "tip_amount",
    "source_month",
)

# A null in any of these makes a trip unusable for training.
CRITICAL_COLUMNS = (PICKUP, DROPOFF, "trip_distance", "PULocationID", "DOLocationID", "total_amount", "tip_amount")
# Columns whose nulls are dropped after projection in training mode.
REMAINING_COLUMNS = ("payment_type", "fare_amount")

# Defaults for non-critical nulls: standard rate, not stored-and-forwarded, no airport fee.
FILL_DEFAULTS = {"RatecodeID": 1, "store_and_fwd_flag": "N", "Airport_fee": 0.0}

# Earliest pickup kept in training mode.
DATE_FLOOR = dt.datetime(2023, 12, 1)


def _floor_literal(floor: dt.datetime) -> Column:
    # As text: a datetime literal would be an instant and shift with the session's time zone.
    return F.lit(floor.isoformat(sep=" ")).cast("timestamp_ntz")


def dedupe_copies(df: DataFrame, key: str = "trip_id", together: str | None = None) -> DataFrame:
    """Keep one row per ``trip_id``; re-sent copies are identical rows.

    Written as a group-by on the id (plus the string columns, which copies
    share) with ``first`` of every other column: the buffers are fixed-width,
    so Spark uses a hash aggregate instead of sorting every row, and columns
    unused downstream are pruned before the shuffle.

    Nearly all ids differ, so combining rows before the shuffle would keep
    whole input files in memory and remove next to nothing. Rows are dealt
    out by id first, and each task holds only its share of the ids.

    With ``together``, a string column that copies share, such as the month, the rows of each of its values also
    end in as few tasks as their size allows. A table partitioned by it can then be written without another shuffle.
    """
    df = df.repartitionByRange(together, key) if together else df.repartition(key)
    strings = [f.name for f in df.schema.fields if f.name != key and f.dataType.typeName() == "string"]
    others = [c for c in df.columns if c != key and c not in strings]
    if not others:
        return df.select(key, *strings).distinct().select(*df.columns)
    out = df.groupBy(key, *strings).agg(*[F.first(c).alias(c) for c in others])
    return out.select(*df.columns)


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace nulls of non-critical columns by their defaults, where present."""
    defaults = FILL_DEFAULTS if defaults is None else defaults
    cols = []
    for name in df.columns:
        if name in defaults:
            cols.append(F.coalesce(F.col(name), F.lit(defaults[name]).cast(df.schema[name].dataType)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def not_null(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def rule_conditions(floor: dt.datetime = DATE_FLOOR) -> list[tuple[str, Column]]:
    """Training-mode rules in order, each as (name, condition that drops a row).

    Every condition is written so that it is true or false, never NULL, on the
    rows that reach it: earlier rules have already removed the nulls it reads.
    """
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    total, fare = F.col("total_amount"), F.col("fare_amount")
    return [
        ("critical_null", ~not_null(CRITICAL_COLUMNS)),
        ("before_floor", pickup < _floor_literal(floor)),
        ("remaining_null", ~not_null(REMAINING_COLUMNS)),
        ("time_order", dropoff < pickup),
        ("negative_distance", F.col("trip_distance") < 0),
        ("monetary", ~((total > 0) & (total < 500) & (fare >= 3) & (fare < 500))),
    ]


def training_keep(floor: dt.datetime = DATE_FLOOR) -> Column:
    """True exactly for rows that pass every training-mode rule."""
    keep = F.lit(True)
    for _, dropped in rule_conditions(floor):
        keep = keep & F.coalesce(~dropped, F.lit(False))
    return keep


def first_failed_rule(floor: dt.datetime = DATE_FLOOR) -> Column:
    """Name of the first training rule a row fails, or NULL when it is kept."""
    expr = None
    for name, dropped in rule_conditions(floor):
        expr = F.when(dropped, F.lit(name)) if expr is None else expr.when(dropped, F.lit(name))
    return expr


def broken_rules(floor: dt.datetime = DATE_FLOOR) -> Column:
    """Names of all training rules that a row breaks, each judged on its own, in alphabetical order.

    A null breaks ``missing_value`` and no rule that compares it.
    """
    total, fare = F.col("total_amount"), F.col("fare_amount")
    rules = {
        "before_floor": F.col(PICKUP) < _floor_literal(floor),
        "fare_range": ~((fare >= 3) & (fare < 500)),
        "missing_value": ~not_null((*CRITICAL_COLUMNS, *REMAINING_COLUMNS)),
        "negative_distance": F.col("trip_distance") < 0,
        "time_order": F.col(DROPOFF) < F.col(PICKUP),
        "total_range": ~((total > 0) & (total < 500)),
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def clean_training(df: DataFrame, floor: dt.datetime = DATE_FLOOR) -> DataFrame:
    """Training-mode cleaning: rules, then one row per trip, defaults filled, columns projected.

    Rules are applied before de-duplication; a copy passes exactly when its
    original does, so the shuffle that removes copies carries only kept rows.
    """
    kept = df.where(training_keep(floor)).select(*CLEAN_COLUMNS)
    return fill_defaults(dedupe_copies(kept), {"RatecodeID": FILL_DEFAULTS["RatecodeID"]})


def clean_inference(df: DataFrame) -> DataFrame:
    """Inference-mode cleaning: one row per trip, defaults filled, every trip kept."""
    kept = df.select(*CLEAN_COLUMNS)
    return fill_defaults(dedupe_copies(kept), {"RatecodeID": FILL_DEFAULTS["RatecodeID"]})


def clean_and_count_fills(df: DataFrame, training: bool, floor: dt.datetime = DATE_FLOOR) -> tuple[DataFrame, Observation]:
    """The cleaned trips of either mode, and counts of the defaults that were filled in.

    The counts come with whatever action writes or reads the cleaned table, without a scan of their own:
    ``rows_in``, the trips that reach the fill, and for each column of ``FILL_DEFAULTS`` the nulls among them.
    Training mode fills after the rules on critical values and the date floor, before all others.
    """
    if training:
        first = [dropped for name, dropped in rule_conditions(floor) if name in ("critical_null", "before_floor")]
        df = df.where(~first[0] & ~first[1])
    trips = dedupe_copies(df.select(*dict.fromkeys((*CLEAN_COLUMNS, *FILL_DEFAULTS))))
    fills = Observation()
    counted = trips.observe(
        fills, F.count(F.lit(1)).alias("rows_in"), *[F.count_if(F.col(c).isNull()).alias(c) for c in FILL_DEFAULTS]
    )
    filled = fill_defaults(counted)
    return (filled.where(training_keep(floor)) if training else filled).select(*CLEAN_COLUMNS), fills


def cleaning_funnel(raw: DataFrame, floor: dt.datetime = DATE_FLOOR) -> DataFrame:
    """Rows removed by each training rule in order, with rows in and out.

    Copies of a trip are counted as the first rule. Because copies are
    identical, the first rule a distinct trip fails is the same for all of its
    copies, so one aggregate over distinct trips gives every other step.
    """
    spark = raw.sparkSession
    rules = [name for name, _ in rule_conditions(floor)]
    totals = raw.agg(F.count(F.lit(1)).alias("n")).first()
    distinct = dedupe_copies(raw.select("trip_id", *CRITICAL_COLUMNS, *REMAINING_COLUMNS))
    by_rule = dict(
        distinct.groupBy(first_failed_rule(floor).alias("rule")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n_raw = totals["n"]
    n_distinct = sum(by_rule.values())
    rows = []
    rows_in = n_raw
    steps = [("duplicate_copy", n_raw - n_distinct)] + [(r, by_rule.get(r, 0)) for r in rules]
    for i, (rule, dropped) in enumerate(steps, start=1):
        rows.append((i, rule, rows_in, dropped, rows_in - dropped))
        rows_in -= dropped
    return spark.createDataFrame(
        rows, "step int, rule string, rows_in bigint, dropped bigint, rows_out bigint"
    )


def clean_monitoring(df: DataFrame) -> DataFrame:
    """Prepare delivered trips for month-by-month monitoring.

    Drops rows with a null critical or remaining value, fills defaults and
    keeps one row per trip; no date, order or range rule applies.
    """
    keep = not_null(CRITICAL_COLUMNS) & not_null(REMAINING_COLUMNS)
    return fill_defaults(dedupe_copies(df.where(keep)))


def pickup_month(col: str = PICKUP) -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def monitoring_months(clean: DataFrame) -> DataFrame:
    """Trips per pickup year-month of monitoring-ready rows."""
    return clean.groupBy(pickup_month().alias("pickup_month")).agg(F.count(F.lit(1)).alias("trips"))
