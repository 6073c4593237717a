"""Panel data for research: one row per session and trading day, including closed sessions."""

from bisect import bisect_left
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    unix_date,
)

from sessionbook.functions.validity import is_valid
from sessionbook.operators.joins import salted_join
from sessionbook.schemas import SESSION_KEY


class TradingDays:
    """Zero-based index of the trading days before a cutoff. The calendar bounds its size."""

    def __init__(self, calendar: DataFrame, until: date):
        trading_days = calendar.filter("day_kind = 'trading'").filter(
            col("calendar_day") < until
        )
        distinct_days = trading_days.select(unix_date("calendar_day")).distinct()
        days = sorted(day for (day,) in distinct_days.collect())
        self.count = len(days)
        self._first, self._end = (days[0], days[-1] + 1) if days else (0, 0)
        self._days = _numbers(days)
        day_range = range(self._first, self._end + 1)
        self._earlier = _numbers([bisect_left(days, day) for day in day_range])

    def day(self, index: Column) -> Column:
        """Return the trading day at the given index."""
        return date_from_unix_date(get(self._days, index))

    def before(self, day: Column) -> Column:
        """Count the trading days before ``day``, or all trading days if ``day`` is null."""
        clamped_day = greatest(least(unix_date(day), lit(self._end)), lit(self._first))
        return self._earlier[clamped_day - self._first]


def build_session_day_panel(
    register: DataFrame, feed_rows: DataFrame, days: TradingDays
) -> DataFrame:
    """Expand each register row to its active trading days, with the latest publication as of each.

    Sessions are joined before they are exploded into days, so that the large result is never
    shuffled.
    """
    sessions = register.filter("begin_session_date is not null").select(
        "id",
        *SESSION_KEY,
        days.before(col("begin_session_date")).alias("first"),
        (days.before(col("end_session_date") + 1) - 1).alias("last"),
    )
    day_index = col("number")
    state = get("states", day_index - days.count + size("states"))
    return (
        salted_join(
            sessions.filter("first <= last"),
            _forward_fill_states(feed_rows, days),
            SESSION_KEY,
            "left",
        )
        .withColumn("number", explode(sequence("first", "last")))
        .select(
            "id",
            *SESSION_KEY,
            days.day(day_index).alias("trading_day"),
            state["dt"].eqNullSafe(days.day(day_index)).alias("published"),
            state["dt"].alias("last_published"),
            state["last_deal"].alias("last_deal"),
            (day_index + 1 - state["days_passed"]).alias("missed_days"),
        )
    )


def _forward_fill_states(feed_rows: DataFrame, days: TradingDays) -> DataFrame:
    """Forward-fill each session's latest publication and trade date across trading days.

    Each ``states`` array has one element per trading day from the session's first publication.
    """
    window = Window.partitionBy(*SESSION_KEY).orderBy("dt")
    state = struct(
        "dt",
        F.max("deal").over(window).alias("last_deal"),
        days.before(col("dt") + 1).alias("days_passed"),
        (days.before(lead("dt").over(window)) - days.before(col("dt"))).alias("lasts"),
    )
    states_sql = "flatten(transform(sort_array(collect_list(step)), s -> array_repeat(s, s.lasts)))"
    return (
        feed_rows.filter(is_valid())
        .groupBy(*SESSION_KEY, "dt")
        .agg(F.max("lasttradedate").alias("deal"))
        .withColumn("step", state)
        .groupBy(*SESSION_KEY)
        .agg(expr(states_sql).alias("states"))
    )


def _numbers(values: list[int]) -> Column:
    return expr(f"cast(array({', '.join(map(str, values))}) as array<int>)")
