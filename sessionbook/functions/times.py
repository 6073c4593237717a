"""Date, deadline and formatting expressions in UTC, independent of the Spark session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from sessionbook.clock import RUN_HOUR, start_of_day

_SECONDS_PER_DAY = 86_400
_RUN_OFFSET_SECONDS = RUN_HOUR * 3_600

# Larger than the full timestamp range in microseconds, so the day takes precedence in the sort key.
_DAY_MULTIPLIER = 10**20


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def is_on_utc_day(column: str, day: date) -> Column:
    """Return whether a timestamp is on a UTC day, as a range that allows predicate pushdown."""
    return (col(column) >= start_of_day(day)) & (
        col(column) < start_of_day(day + timedelta(days=1))
    )


def day_end_seconds(day: Column | str) -> Column:
    """Return the UTC midnight at the end of a day, in epoch seconds."""
    return (unix_date(day).cast("long") + 1) * _SECONDS_PER_DAY


def due_time(trading_day: Column | str) -> Column:
    """Return the arrival deadline for a trading day's rows: the time of the next day's run."""
    return timestamp_seconds(day_end_seconds(trading_day) + _RUN_OFFSET_SECONDS)


def is_late() -> Column:
    """Return whether a feed row arrived after the run that should have processed it."""
    return col("loaded_at") > due_time("dt")


def first_run_day(timestamp: Column | str) -> Column:
    """Return the date of the first scheduled run at or after a timestamp."""
    shifted = timestamp_micros(
        unix_micros(timestamp) - (_RUN_OFFSET_SECONDS * 1_000_000 + 1)
    )
    return date_add(utc_day(shifted), 1)


def next_run_time(column: str) -> Column:
    """Return the time of the first scheduled run strictly after a timestamp."""
    last_run_day = floor(
        (unix_seconds(column) - _RUN_OFFSET_SECONDS) / _SECONDS_PER_DAY
    )
    return timestamp_seconds(
        (last_run_day + 1) * _SECONDS_PER_DAY + _RUN_OFFSET_SECONDS
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from start to end, truncated toward zero."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def format_timestamp(column: str) -> Column:
    """Format a timestamp like ``28-04-2022 15:04:09``, truncating fractional seconds."""
    time_of_day = format_duration(pmod(unix_seconds(column), _SECONDS_PER_DAY))
    return concat(date_format(utc_day(column), "dd-MM-yyyy "), time_of_day)


def format_duration(seconds: Column) -> Column:
    """Format whole seconds like ``27:03:09`` or ``-00:00:04``; hours do not wrap at 24."""
    abs_seconds = F.abs(seconds)
    formatted = format_string(
        "%s%02d:%02d:%02d",
        when(seconds < 0, "-").otherwise(""),
        call_function("div", abs_seconds, lit(3_600)),
        floor(abs_seconds % 3_600 / 60),
        abs_seconds % 60,
    )
    return when(seconds.isNotNull(), formatted)


def publication_sort_key() -> Column:
    """Return a numeric sort key that orders feed rows by ``dt``, then ``loaded_at``.

    Spark computes the min or max of a number with a hash aggregate, whereas a struct of the two
    columns would force a sort aggregate.
    """
    return expr(
        f"cast(unix_date(dt) as decimal(10)) * {_DAY_MULTIPLIER} + unix_micros(loaded_at)"
    )


def decode_loaded_at(sort_key: str, day: str) -> Column:
    """Decode ``loaded_at`` from a publication sort key and its trading day."""
    micros = f"{sort_key} - cast(unix_date({day}) as decimal(10)) * {_DAY_MULTIPLIER}"
    return expr(f"timestamp_micros(cast({micros} as bigint))")
