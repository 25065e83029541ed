"""Jobs on routes: pairs of pickup and dropoff zone, in the direction of travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import wall_clock_micros
from farelens.functions.ranks import grouped_percentiles
from farelens.operators.joins import lookup_join
from farelens.operators.history import trailing_means
from farelens.plans.inputs import (
    CLEAN_TRAIN_SQL,
    HISTORY_SQL,
    clean_train_trips,
    clean_trip_history,
    tables,
    test_trips,
    with_fare,
)
from farelens.sources.tables import DROPOFF, PICKUP

ROUTE = ["PULocationID", "DOLocationID"]


def quote_route_fares(spark: SparkSession, folder: str) -> DataFrame:
    """For every quote request, how many clean train trips took its route, and the range of fares they paid.

    A resubmitted request counts once. Requests for a route without trips stay, with 0 and nulls.
    """
    t = tables(spark, folder)
    fares = grouped_percentiles(with_fare(clean_train_trips(t)), ROUTE, ["fare"], [0.1, 0.5, 0.9])
    requests = t.quote_requests().groupBy("request_id").agg(*[F.first(c).alias(c) for c in ROUTE])
    quoted = lookup_join(requests, fares.select(*ROUTE, "n", "percentiles"), ROUTE)
    return quoted.select(
        "request_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("comparable_trips"),
        *[F.col("percentiles")[i].alias(name) for i, name in enumerate(("fare_p10", "fare_p50", "fare_p90"))],
    )


QUOTE_ROUTE_FARES_SQL = CLEAN_TRAIN_SQL + """,
q AS (SELECT request_id, any_value(PULocationID) AS pu, any_value(DOLocationID) AS dz FROM quote_requests GROUP BY 1),
r AS (SELECT PULocationID AS pu, DOLocationID AS dz, count(*) AS n,
             quantile_cont(total_amount - tip_amount, 0.1) AS p10, quantile_cont(total_amount - tip_amount, 0.5) AS p50,
             quantile_cont(total_amount - tip_amount, 0.9) AS p90 FROM clean_train GROUP BY 1, 2)
SELECT request_id, coalesce(n, 0) AS comparable_trips, p10 AS fare_p10, p50 AS fare_p50, p90 AS fare_p90
FROM q LEFT JOIN r USING (pu, dz)"""


def route_history_features(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """For every train and test trip, how many trips ended on its route in the days before its pickup, and their mean fare.

    Only what was known at the pickup counts, so these features leak neither the trip's own fare nor later ones.
    Trips without a pickup time or zone, and those on a route without recent trips, have 0 and null.
    """
    t = tables(spark, folder)
    ended = with_fare(clean_trip_history(t)).select(*ROUTE, wall_clock_micros(DROPOFF).alias("at"), F.col("fare").alias("value"))
    trips = [
        some.select("trip_id", F.lit(split).alias("split"), *ROUTE, wall_clock_micros(PICKUP).alias("at"))
        for split, some in (("train", clean_train_trips(t)), ("test", test_trips(t)))
    ]
    found = trailing_means(trips[0].unionByName(trips[1]), ended, ROUTE, 24 * days)
    return found.select("trip_id", "split", F.col("n").alias("route_trips"), F.col("mean").alias("route_mean_fare"))


ROUTE_HISTORY_FEATURES_SQL = HISTORY_SQL + """,
q AS (SELECT trip_id, 'train' AS split, tpep_pickup_datetime AS began, PULocationID AS pu, DOLocationID AS dz FROM clean_train
      UNION ALL SELECT trip_id, 'test', tpep_pickup_datetime, PULocationID, DOLocationID FROM test_trips)
SELECT q.trip_id, split, count(h.trip_id) AS route_trips, avg(h.total_amount - h.tip_amount) AS route_mean_fare
FROM q LEFT JOIN history h ON h.PULocationID = pu AND h.DOLocationID = dz
  AND h.tpep_dropoff_datetime < began AND h.tpep_dropoff_datetime >= began - INTERVAL 672 HOUR
GROUP BY ALL"""
