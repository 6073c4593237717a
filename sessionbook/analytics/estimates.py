"""Approximate feed statistics: one scan each, with a shuffle size independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    percentile_approx,
    trunc,
    unix_seconds,
    xxhash64,
)

from sessionbook.functions.times import day_end_seconds
from sessionbook.schemas import SESSION_KEY

# An HLL sketch with 2**13 registers has a standard error of about 1%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
# Tracking this many security codes keeps the count error below 0.05% of the feed's rows.
_MAX_ITEMS_TRACKED = 10_000


def estimate_distinct_securities(feed_rows: DataFrame) -> DataFrame:
    """Estimate distinct securities and sessions per board and month, merging sketches for totals."""
    sketch_keys = {"security_count": ["securityid"], "session_count": SESSION_KEY}
    return (
        feed_rows.filter("dt is not null")
        .groupBy("boardid", trunc("dt", "month").alias("month_start"))
        .agg(
            count("*").alias("rows"),
            *(_build_hll_sketch(key).alias(name) for name, key in sketch_keys.items()),
        )
        .cube("boardid", "month_start")
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )


def estimate_arrival_delays(feed_rows: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles per feed and month, in seconds after the trading day ends."""
    quantiles = percentile_approx(
        "delay", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        feed_rows.filter("dt is not null")
        .withColumn("delay", unix_seconds("loaded_at") - day_end_seconds("dt"))
        .groupBy("feed", trunc("dt", "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(feed_rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the security codes that account for at least ``min_share`` of a feed's rows.

    The threshold is 75% of ``min_share``, so that sketch error cannot cause false negatives.
    """
    threshold = min_share * 0.75
    max_candidates = int(1 / threshold) + 1
    top_k = F.expr(f"approx_top_k(securityid, {max_candidates}, {_MAX_ITEMS_TRACKED})")
    return (
        feed_rows.groupBy("feed")
        .agg(count("*").alias("feed_rows"), top_k.alias("top"))
        .select("feed", "feed_rows", inline("top"))
        .filter(col("count") >= col("feed_rows") * threshold)
        .selectExpr(
            "feed", "item as securityid", "feed_rows", "count as estimated_rows"
        )
    )


def _build_hll_sketch(columns: Sequence[str]) -> Column:
    """Build an HLL sketch of the columns' hash, as it takes one value and skips nulls and empty strings."""
    hash_inputs = [expr for name in columns for expr in (col(name), isnull(name))]
    return hll_sketch_agg(xxhash64(*hash_inputs), _HLL_LG_CONFIG_K)
