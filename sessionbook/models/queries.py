"""Named queries that fit a model on a directory of tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from sessionbook.clock import DEFAULT_CLOCK, RunClock
from sessionbook.models.anomalies import score_anomalies
from sessionbook.models.patterns import cluster_sessions
from sessionbook.models.reopening import predict_reopening
from sessionbook.models.volume import forecast_volumes
from sessionbook.sources.tables import Tables


def reopen_prediction(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Predict each inactive session's reopening probability, with a backtest as of 30 days ago."""
    return predict_reopening(
        Tables(spark, data_dir).feeds(), clock, clock.days_back(30)
    )


def board_volume_forecast(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Forecast daily session counts per feed and board as of two weeks ago, alongside actuals."""
    return forecast_volumes(Tables(spark, data_dir).feeds(), clock.days_back(14))


def session_activity_clusters(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each session's publication features and its assignment to one of four clusters."""
    return cluster_sessions(Tables(spark, data_dir).feeds(), clock)


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session's gaps, duplicates, late rows and attribute variants against its board."""
    return score_anomalies(Tables(spark, data_dir).feeds())
