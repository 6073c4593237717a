"""Build the source side of the merge from the current feeds and listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from sessionbook.clock import RunClock
from sessionbook.functions.lifecycle import INITIAL_END_DATE
from sessionbook.operators.joins import join_on
from sessionbook.schemas import LISTING_ATTRIBUTES, LISTING_KEY


def aggregate_listings(listings: DataFrame) -> DataFrame:
    """Return each attribute's maximum and a ``listing_rows`` count per security and board."""
    aggregates = [F.max(name).alias(name) for name in LISTING_ATTRIBUTES]
    return listings.groupBy(*LISTING_KEY).agg(
        *aggregates, count("*").alias("listing_rows")
    )


def with_listing_attributes(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add listing attributes to aggregated rows. Duplicate listings never cause join fan-out."""
    enriched = join_on(df, aggregate_listings(listings), LISTING_KEY, "left")
    return enriched.withColumn("listing_rows", expr("coalesce(listing_rows, 0)"))


def build_session_source(
    bounds: DataFrame, listings: DataFrame, clock: RunClock
) -> DataFrame:
    """Enrich session bounds with listing attributes and the end date for a new register row."""
    return with_initial_end_date(
        with_listing_attributes(bounds, listings).drop("listing_rows"), clock
    )


def with_initial_end_date(bounds: DataFrame, clock: RunClock) -> DataFrame:
    """Derive ``end_session_date`` from maturity and inactivity only, ignoring the register."""
    temp_columns = {"new": struct("matdate", "max_dayoftrade"), **clock.columns()}
    with_end_date = bounds.withColumns(temp_columns).withColumn(
        "end_session_date", expr(INITIAL_END_DATE)
    )
    return with_end_date.drop(*temp_columns)
