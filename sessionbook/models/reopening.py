"""Predict whether an inactive session will reopen."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, exp, explode, lit, when

from sessionbook.clock import RunClock
from sessionbook.operators.day_sets import collect_days_by_key, gaps
from sessionbook.schemas import SESSION_KEY
from sessionbook.sources.scratch import Scratch, materialize_for_session

# A session counts as reopened if it is published within this many days of the cutoff.
HORIZON_DAYS = 28

# Durations are binned on a log scale, which bounds the training set size for any session count.
_BASE_FEATURES = {
    "silence": "datediff(cutoff_day, last_day)",
    "seen_days": "size(seen)",
    "span": "datediff(last_day, seen[0]) + 1",
    "longest_gap": "coalesce(array_max(gaps), 1)",
}
_FEATURES = (
    *_BASE_FEATURES,
    "greatest(silence - longest_gap, 0)",
    "if(seen_days = 0, 1, 0)",
    "silence * (span - seen_days)",
)


def predict_reopening(
    feed_df: DataFrame,
    clock: RunClock,
    holdout_day: date,
    num_training_cutoffs: int = 3,
    training_step_days: int = 14,
) -> DataFrame:
    """Predict the reopening probability of each session that is inactive on the run day.

    Sessions inactive on ``holdout_day`` are also scored and returned with their true label for
    evaluation. To prevent leakage, training uses no rows from that day onward, and each
    prediction uses only rows before its own cutoff.

    The model trains on all sessions inactive at each of ``num_training_cutoffs`` earlier cutoffs,
    ``training_step_days`` apart. The latest cutoff's label window ends just before ``holdout_day``.
    """
    sessions_df = materialize_for_session(collect_days_by_key(feed_df, SESSION_KEY))
    training_days = [
        holdout_day - timedelta(days=HORIZON_DAYS + n * training_step_days)
        for n in range(num_training_cutoffs)
    ]
    probability = _fit_logistic_regression(
        _build_silent_session_features(sessions_df, training_days, clock.silence_days)
    )
    return _build_silent_session_features(
        sessions_df, [holdout_day, clock.run_day], clock.silence_days
    ).select(
        "cutoff_day",
        *SESSION_KEY,
        "last_day",
        when(col("cutoff_day") == holdout_day, col("came_back")).alias("came_back"),
        probability.alias("probability"),
    )


def _build_silent_session_features(
    sessions_df: DataFrame, cutoffs: Sequence[date], silence_days: int
) -> DataFrame:
    """Build point-in-time features and labels for the sessions inactive at each cutoff."""

    def published_within(start_offset: int, end_offset: int) -> str:
        return f"exists(days, day -> datediff(day, cutoff_day) between {start_offset} and {end_offset})"

    return (
        sessions_df.withColumn("cutoff_day", explode(lit(list(cutoffs))))
        .filter(f"days[0] < cutoff_day and not {published_within(-silence_days, -1)}")
        .selectExpr("*", "filter(days, day -> day < cutoff_day) as seen")
        .withColumns({"last_day": element_at("seen", -1), "gaps": gaps("seen")})
        .selectExpr(
            "cutoff_day",
            *SESSION_KEY,
            "last_day",
            f"{published_within(0, HORIZON_DAYS - 1)} as came_back",
            *(
                f"rint(4 * log2({expr})) / 4 as {name}"
                for name, expr in _BASE_FEATURES.items()
            ),
        )
    )


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit a logistic regression on count-weighted bins and return its probability expression."""
    with Scratch(training_df.sparkSession) as scratch:
        grouped = training_df.groupBy(
            *_BASE_FEATURES, F.expr("double(came_back) as label")
        )
        bins_df = scratch.store(grouped.agg(F.expr("double(count(*)) as weight")))
        totals_df = bins_df.selectExpr(
            "nvl(sum(weight), 0)", "nvl(sum(weight * label), 0)"
        )
        total_count, positive_count = totals_df.first()
        if positive_count in (0, total_count):
            return lit((positive_count + 1) / (total_count + 2))
        features = array(*(F.expr(feature).cast("double") for feature in _FEATURES))
        estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
        model = estimator.fit(bins_df.withColumn("features", array_to_vector(features)))
    terms = (
        F.expr(feature) * float(coef)
        for feature, coef in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
