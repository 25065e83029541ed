"""Calendar expressions on a pickup timestamp: hour, weekday, holidays, day parts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# Short weekday labels, Monday first.
DAY_ABBREVIATIONS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Fixed-date holidays as (month, day): New Year, Juneteenth, Independence Day,
# Veterans Day, Christmas.
FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))
# Floating holidays as (month, weekday with Monday = 0, nth occurrence):
# Martin Luther King Jr. Day, Presidents' Day, Labor Day, Columbus Day, Thanksgiving.
NTH_WEEKDAY_HOLIDAYS = ((1, 0, 3), (2, 0, 3), (9, 0, 1), (10, 0, 2), (11, 3, 4))
# Holidays on the last given weekday of a month: Memorial Day (last Monday of May).
LAST_WEEKDAY_HOLIDAYS = ((5, 0),)

# Rush hours used by the features: mornings 7-9 and afternoons 16-19, any day.
RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts) -> Column:
    return F.hour(as_col(ts)).cast("int")


def weekday_of(ts) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(as_col(ts)).cast("int")


def is_weekend(ts) -> Column:
    return (weekday_of(ts) >= 5).cast("int")


def is_holiday(ts) -> Column:
    """1 when the date is a listed public holiday, with no shift for weekends.

    Pure date arithmetic: the nth weekday of a month is the day whose weekday
    matches and whose day of month falls in days 7(n-1)+1 .. 7n; the last one
    is the matching day within seven days of the month's end.
    """
    ts = as_col(ts)
    month, day, wd = F.month(ts), F.dayofmonth(ts), F.weekday(ts)
    cond = F.lit(False)
    for m, d in FIXED_HOLIDAYS:
        cond = cond | ((month == m) & (day == d))
    for m, w, n in NTH_WEEKDAY_HOLIDAYS:
        cond = cond | ((month == m) & (wd == w) & day.between(7 * (n - 1) + 1, 7 * n))
    for m, w in LAST_WEEKDAY_HOLIDAYS:
        days_in_month = F.dayofmonth(F.last_day(ts))
        cond = cond | ((month == m) & (wd == w) & (day > days_in_month - 7))
    return cond.cast("int")


def is_rush_hour(ts) -> Column:
    return hour_of(ts).isin(*RUSH_HOURS).cast("int")


def time_of_day_bucket(ts) -> Column:
    """0 before 6 am, 2 in rush hours, otherwise 1."""
    h = hour_of(ts)
    return F.when(h < 6, 0).when(h.isin(*RUSH_HOURS), 2).otherwise(1).cast("int")


def hour_sin(hour: Column) -> Column:
    return F.sin(F.lit(2 * math.pi) * hour / F.lit(24.0))


def hour_cos(hour: Column) -> Column:
    return F.cos(F.lit(2 * math.pi) * hour / F.lit(24.0))


def day_name(weekday: Column, names=DAY_NAMES) -> Column:
    """Name of a Monday = 0 weekday."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), weekday + 1)


def duration_minutes(start, end) -> Column:
    """Fractional minutes between two wall-clock timestamps."""
    micros = F.timestamp_diff("MICROSECOND", as_col(start), as_col(end))
    return micros / F.lit(60_000_000.0)


def wall_clock_micros(ts) -> Column:
    """Microseconds since 1970 on the wall clock, whatever the session's time zone."""
    ts = as_col(ts)
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    minutes = days * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def is_overnight(hour: Column) -> Column:
    """Pickup at 8 pm or later, or before 6 am."""
    return (hour >= 20) | (hour < 6)


def is_weekday_evening_rush(hour: Column, weekday: Column) -> Column:
    """Monday-Friday pickups in hours 16-19."""
    return (weekday < 5) & hour.between(16, 19)
