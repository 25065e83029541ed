"""Rule-based fare estimate from the published metered tariff.

The tariff is a parameter object so that a new schedule is a new value, not
new code. Zone roles (Manhattan, congestion area) come from the zone
dimension; airport ids are part of the tariff.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tariff:
    """Amounts in dollars of the yellow-cab tariff used for the estimate."""

    initial_charge: float = 3.0
    per_mile: float = 3.5
    flat_fare: float = 70.0
    flat_zone: int = 132
    congestion_surcharge: float = 2.5
    overnight_extra: float = 1.0
    rush_extra: float = 2.5
    flat_rush_extra: float = 5.0
    airport_pickup_fee: float = 2.5
    airport_pickup_zones: tuple = (132, 138)
    laguardia_zone: int = 138
    laguardia_fee: float = 5.0
    newark_zone: int = 1
    newark_fee: float = 20.0
    improvement_surcharge: float = 1.0
    mta_tax: float = 0.5


DEFAULT_TARIFF = Tariff()

ESTIMATE_COLUMNS = (
    "est_base_fare",
    "est_congestion_surcharge",
    "est_extra",
    "est_airport_fee",
    "est_improvement_surcharge",
    "est_mta_tax",
    "est_total_fare_without_tolls",
)


def estimate_columns(
    miles: Column,
    pu: Column,
    do: Column,
    hour: Column,
    weekday: Column,
    pu_manhattan: Column,
    do_manhattan: Column,
    pu_congestion: Column,
    do_congestion: Column,
    tariff: Tariff = DEFAULT_TARIFF,
) -> list[Column]:
    """The six fare components and their sum, as named columns.

    A flat trip has the flat-rate zone at one end and Manhattan at the other.
    Flags are 0/1 integers; hour is 0-23 and weekday has Monday = 0.
    """
    flat = ((pu == tariff.flat_zone) & (do_manhattan == 1)) | ((do == tariff.flat_zone) & (pu_manhattan == 1))
    base = F.when(flat, F.lit(tariff.flat_fare)).otherwise(F.lit(tariff.initial_charge) + F.lit(tariff.per_mile) * miles)
    congestion = F.when((pu_congestion == 1) | (do_congestion == 1), F.lit(tariff.congestion_surcharge)).otherwise(F.lit(0.0))
    extra = (
        F.when((hour >= 20) | (hour < 6), F.lit(tariff.overnight_extra))
        .when((weekday < 5) & hour.between(16, 19), F.when(flat, F.lit(tariff.flat_rush_extra)).otherwise(F.lit(tariff.rush_extra)))
        .otherwise(F.lit(0.0))
    )
    airport = (
        F.when(pu.isin(*tariff.airport_pickup_zones), F.lit(tariff.airport_pickup_fee)).otherwise(F.lit(0.0))
        + F.when((pu == tariff.laguardia_zone) | (do == tariff.laguardia_zone), F.lit(tariff.laguardia_fee)).otherwise(F.lit(0.0))
        + F.when((pu == tariff.newark_zone) | (do == tariff.newark_zone), F.lit(tariff.newark_fee)).otherwise(F.lit(0.0))
    )
    improvement = F.lit(tariff.improvement_surcharge)
    mta = F.lit(tariff.mta_tax)
    total = base + congestion + extra + airport + improvement + mta
    return [
        base.cast("double").alias("est_base_fare"),
        congestion.cast("double").alias("est_congestion_surcharge"),
        extra.cast("double").alias("est_extra"),
        airport.cast("double").alias("est_airport_fee"),
        improvement.cast("double").alias("est_improvement_surcharge"),
        mta.cast("double").alias("est_mta_tax"),
        total.cast("double").alias("est_total_fare_without_tolls"),
    ]
