"""Date helpers written as integer arithmetic so they stay inside codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.rules import Period


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0; consecutive calendar months differ by one."""
    return year.cast("int") * F.lit(12) + month.cast("int") - F.lit(1)


def month_index_of(d: dt.date) -> int:
    return d.year * 12 + d.month - 1


def month_start_of_index(idx: Column) -> Column:
    """First day of the month with the given :func:`month_index`."""
    return F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def ts_month_index(ts: Column) -> Column:
    return month_index(F.year(ts), F.month(ts))


def moment(t: dt.datetime) -> Column:
    """A date and time without time zone, the same in every session."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def in_period(ts: Column, period: Period) -> Column:
    """Range predicate on the raw column, so Parquet row groups can be skipped."""
    return (ts >= moment(period.start)) & (ts <= moment(period.end))


DAY_MICROS = 86_400_000_000


def _micros_of_day(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (F.hour(ts) * 60 + F.minute(ts)).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds by the clock, without changes to summer time."""
    return F.date_diff(end, start).cast("long") * DAY_MICROS + _micros_of_day(end) - _micros_of_day(start)
