"""Forecast daily session counts per feed and board."""

from datetime import date, timedelta
from itertools import count, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    inline,
    lag,
    least,
    lit,
    sequence,
    try_divide,
    var_pop,
    weekday,
)

from sessionbook.operators.day_sets import count_keys_per_day
from sessionbook.schemas import FEED_SESSION_KEY

_SERIES_KEY = ["feed", "boardid"]
# Averaging window for the baseline, in weekdays.
_BASELINE_DAYS = 10
# Bounds on the smoothing factor, i.e. the weight of the latest day in the level.
_MIN_SMOOTHING, _MAX_SMOOTHING = 0.05, 0.8
_TREND_DAMPING = 0.5


def forecast_volumes(
    feed_df: DataFrame, first_day: date, horizon: int = 10
) -> DataFrame:
    """Forecast ``horizon`` weekdays from ``first_day``, alongside actuals and a mean baseline.

    Each series has an exponentially smoothed level and a damped trend weighted by its R-squared.
    Both are fitted on all weekdays strictly before ``first_day``. Forecasts are rounded to whole
    sessions. Only the aggregation into daily counts per board scales with the size of the feeds.
    """
    volumes_df = _build_volume_series(feed_df, first_day, horizon)
    agg_exprs = {
        "level": "sum(weight * sound) / sum(weight)",
        "level_time": "sum(weight * t) / sum(weight)",
        "trend": f"coalesce({_TREND_DAMPING} * regr_slope(sound, t) * regr_r2(sound, t), 0)",
        "baseline_keys": f"avg(volume) filter (where t between -{_BASELINE_DAYS} and -1)",
        "future": "collect_list(struct(dt, t, volume)) filter (where t >= 0)",
    }
    return (
        _with_smoothing_weights(_with_training_volumes(volumes_df))
        .groupBy(*_SERIES_KEY)
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        .select("*", inline("future"))
        .selectExpr(
            *_SERIES_KEY,
            "dt",
            "volume as actual_keys",
            "baseline_keys",
            "rint(greatest(level + trend * (t - level_time), 0)) as forecast_keys",
        )
    )


def _with_training_volumes(volumes_df: DataFrame) -> DataFrame:
    """Add training volumes as ``sound``: past days only, excluding missing or partial loads."""
    daily_total = F.sum(F.expr("if(t < 0, volume, null)")).over(
        Window.partitionBy("feed", "dt")
    )
    # Weight the median by volume so the many empty days added by one misdated row do not skew it.
    weighted_median = F.expr("percentile(delivered, 0.5, nvl(delivered, 0))").over(
        Window.partitionBy("feed")
    )
    return (
        volumes_df.withColumn("delivered", daily_total)
        .withColumn("usual", weighted_median)
        .withColumn("sound", F.expr("if(2 * delivered >= usual, volume, null)"))
    )


def _with_smoothing_weights(volumes_df: DataFrame) -> DataFrame:
    """Add exponential weights that decay quickly for autocorrelated series and slowly for noise."""
    series_window = Window.partitionBy(*_SERIES_KEY)
    first_diff = col("sound") - lag("sound").over(series_window.orderBy("t"))
    noise_ratio = try_divide(
        avg(F.pow("step", 2)).over(series_window),
        2 * var_pop("sound").over(series_window),
    )
    autocorrelation = "greatest(1 - jitter, 0)"
    smoothing = f"least(greatest(pow({autocorrelation}, 2), {_MIN_SMOOTHING}), {_MAX_SMOOTHING})"
    return (
        volumes_df.withColumn("step", first_diff)
        .withColumn("jitter", noise_ratio)
        .withColumn("weight", F.expr(f"nvl2(sound, pow(1 - {smoothing}, -t), null)"))
    )


def _build_volume_series(
    feed_df: DataFrame, first_day: date, horizon: int
) -> DataFrame:
    """Return zero-filled weekday volumes for each series; ``t`` is 0 on the first forecast day."""
    baseline_start = _nth_weekday(first_day - timedelta(days=1), -1, _BASELINE_DAYS)
    last_day = _nth_weekday(first_day, 1, horizon)
    counts_df = count_keys_per_day(
        feed_df.filter(col("dt") <= last_day), FEED_SESSION_KEY, _SERIES_KEY
    )
    days = sequence(least("since", lit(baseline_start)), lit(last_day))
    return (
        counts_df.groupBy(*_SERIES_KEY)
        .agg(F.min("dt").alias("since"))
        .filter(col("since") < first_day)
        .withColumn("days", F.filter(days, lambda day: weekday(day) < 5))
        .selectExpr(
            *_SERIES_KEY, "size(days) as n_days", "posexplode(days) as (position, dt)"
        )
        .join(counts_df, [*_SERIES_KEY, "dt"], "left")
        .selectExpr(
            *_SERIES_KEY,
            "dt",
            f"position - n_days + {horizon} as t",
            "nvl(key_count, 0) as volume",
        )
    )


def _nth_weekday(start: date, step: int, n: int) -> date:
    days = (start + timedelta(days=offset) for offset in count(0, step))
    return next(islice((day for day in days if day.weekday() < 5), n - 1, None))
