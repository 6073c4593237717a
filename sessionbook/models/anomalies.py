"""Score sessions for anomalies relative to other sessions on the same board."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct

from sessionbook.functions.times import is_late
from sessionbook.models.patterns import compute_publication_patterns
from sessionbook.operators.joins import join_on, small_lookup_join
from sessionbook.schemas import ATTRIBUTES, SESSION_KEY
from sessionbook.sources.scratch import materialize_for_session

# Pseudo-count of on-time rows per session, so that a single late row does not look extreme.
_PRIOR_ROWS = 5
# (SQL expression, stddev floor) per metric. The floor keeps low-variance boards from inflating
# the scores of small deviations.
_ANOMALY_METRICS = {
    "gaps": ("ln(1 + longest_pause)", 0.25),
    "repeats": ("ln(row_count / day_count)", 0.05),
    "delays": (f"late_rows / (row_count + {_PRIOR_ROWS})", 0.02),
    "attributes": ("ln(spellings)", 0.25),
}
_ANOMALY_THRESHOLD = 4


def score_anomalies(feed_df: DataFrame) -> DataFrame:
    """Score each session's gaps, duplicates, late rows and attribute variants against its board.

    Each ``<metric>_score`` is a z-score within the board, clipped to 0 below the mean.
    ``anomaly_score`` is their L2 norm and ``main_symptom`` names the top metric, if any is above 0.
    ``flagged`` marks sessions for manual review.
    """
    features_df = materialize_for_session(_build_session_features(feed_df))
    board_stats_df = features_df.groupBy("boardid").agg(
        *(
            struct(
                F.expr(f"avg({expr}) as mean"),
                F.expr(f"greatest(stddev_pop({expr}), {min_stddev}) as spread"),
            ).alias(name)
            for name, (expr, min_stddev) in _ANOMALY_METRICS.items()
        )
    )
    score_exprs = [
        f"greatest(({expr} - {name}.mean) / {name}.spread, 0) as {name}_score"
        for name, (expr, _) in _ANOMALY_METRICS.items()
    ]
    sum_of_squares = " + ".join(f"pow({name}_score, 2)" for name in _ANOMALY_METRICS)
    score_structs = ", ".join(
        f"struct({name}_score as score, '{name}' as name)" for name in _ANOMALY_METRICS
    )
    return (
        small_lookup_join(features_df, board_stats_df, ["boardid"])
        .selectExpr(*features_df.columns, *score_exprs)
        .selectExpr("*", f"sqrt({sum_of_squares}) as anomaly_score")
        .selectExpr(
            "*",
            f"if(anomaly_score > 0, greatest({score_structs}).name, null) as main_symptom",
            f"anomaly_score >= {_ANOMALY_THRESHOLD} as flagged",
        )
    )


def _build_session_features(feed_df: DataFrame) -> DataFrame:
    counts_df = (
        feed_df.filter("dt is not null")
        .groupBy(*SESSION_KEY, *ATTRIBUTES)
        .agg(count("*").alias("rows"), count_if(is_late()).alias("late"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("late").alias("late_rows"),
            count("*").alias("spellings"),
        )
    )
    return join_on(compute_publication_patterns(feed_df), counts_df, SESSION_KEY).drop(
        "span", "last_day"
    )
