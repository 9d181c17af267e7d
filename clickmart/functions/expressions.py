"""Column expressions shared by the jobs.

All calendar logic works on UTC epoch values, so results do not depend on the
session time zone. Time filters are written as plain ranges on the stored
timestamp column so that Parquet predicate pushdown applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 9, 1, tzinfo=UTC)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise a report clock to an aware UTC datetime."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def yyyymm(d: str | Column) -> Column:
    """Month of a date as the integer year * 100 + month."""
    return (F.year(col(d)) * 100 + F.month(col(d))).cast("int")


def month_index(d: str | Column) -> Column:
    """Months since year 0, so differences count calendar-month boundaries."""
    return F.year(col(d)) * 12 + F.month(col(d))


def hour_index(ts: str | Column) -> Column:
    """Whole hours since the epoch, so differences count hour boundaries."""
    return F.floor(F.unix_seconds(col(ts)) / F.lit(3600))


def round_even(x: Column, digits: int) -> Column:
    """Round a double half to even at `digits` decimals: scale, rint, unscale.

    Only for values that are doubles already; ratios of whole numbers go
    through `ratio_even`, which is exact.
    """
    scale = float(10**digits)
    return (F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)).cast("double")


def ratio_even(num: Column, den: Column, digits: int = 2) -> Column:
    """num / den rounded half to even at `digits` decimals, exactly, as a double.

    `num` is a whole number (or a decimal that is whole after shifting by
    `digits`) and `den` a positive whole number. The quotient is split into
    floor and remainder in decimal arithmetic, so a ratio that lies exactly
    halfway, such as 87 / 40 = 2.175, rounds to the even neighbour (2.18)
    instead of following the binary error of a double. NULL when den is 0
    or NULL.
    """
    exact = "decimal(38,0)"
    n = (num.cast("decimal(38,2)") * F.lit(10**digits)).cast(exact)
    d = F.when(den != 0, den).cast(exact)
    rem = F.pmod(n, d)
    quot = ((n - rem) / d).cast(exact)
    twice = rem * F.lit(2)
    up = (twice > d) | ((twice == d) & (F.pmod(quot, F.lit(2)) == 1))
    rounded = quot + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return (rounded.cast("double") / F.lit(float(10**digits))).cast("double")


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half to even, exactly; NULL when whole is 0."""
    return ratio_even(part.cast("decimal(38,0)") * F.lit(100), whole, digits)


def floor_div(x: str | Column, n: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    c = col(x)
    exact_multiple = (c - F.pmod(c, F.lit(n))).cast("decimal(20,0)")
    return F.floor(exact_multiple / F.lit(n)).cast("long")


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(as_utc(value)).cast("timestamp")


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def first_non_null(value: str, order: list[str | Column]) -> Column:
    """Aggregate: `value` of the smallest `order` among rows where `value` is not NULL.

    Rows with a NULL value contribute nothing, so an earlier NULL never hides a
    later filled value. NULL when no row has a value.
    """
    candidate = F.struct(*[col(o) for o in order], F.col(value).alias("v"))
    return F.min(F.when(F.col(value).isNotNull(), candidate))["v"]


def report_month(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """First day of the calendar month before as_of's month, and of as_of's month."""
    a = as_utc(as_of)
    end = dt.date(a.year, a.month, 1)
    prev = end - dt.timedelta(days=1)
    return dt.date(prev.year, prev.month, 1), end


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)
