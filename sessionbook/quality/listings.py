"""Check the listings for internal consistency and reconcile them with the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    struct,
)

from sessionbook.functions.labels import all_matching_labels
from sessionbook.operators.joins import join_on, salted_join
from sessionbook.register.source import with_listing_attributes
from sessionbook.schemas import LISTING_ATTRIBUTES, LISTING_KEY, SESSION_KEY

_LISTING_CHECKS = {
    "repeated": "listing_rows > 1 and variants = 1",
    "conflicting": "variants > 1",
    "inverted": "inverted",
    "unlisted": "listing_rows = 0",
    "never_published": "feed_rows = 0",
}


def find_listing_issues(feed_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return one row per security, board and failed listing check."""
    listing_stats_df = listings_df.groupBy(*LISTING_KEY).agg(
        count("*").alias("listing_rows"),
        count_distinct(struct(*LISTING_ATTRIBUTES)).alias("variants"),
        expr("any(listed_till < listed_from) as inverted"),
    )
    feed_counts_df = feed_df.groupBy(*LISTING_KEY).agg(count("*").alias("feed_rows"))
    count_cols = ["listing_rows", "feed_rows"]
    return (
        join_on(listing_stats_df, feed_counts_df, LISTING_KEY, "full")
        .fillna(0, count_cols)
        .select(
            *LISTING_KEY,
            explode(all_matching_labels(_LISTING_CHECKS)).alias("issue"),
            *count_cols,
        )
    )


def join_raw_listings(feed_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Left join the distinct session keys to the listings without deduplicating the listings."""
    keys_df = feed_df.filter("dt is not null").select(*SESSION_KEY).distinct()
    listing_counts_df = with_listing_attributes(keys_df, listings_df).drop(
        *LISTING_ATTRIBUTES
    )
    # Use an inner join plus a union: an outer join could not split a skewed listing key.
    matched_df = salted_join(listings_df, listing_counts_df, LISTING_KEY)
    unmatched_df = listing_counts_df.filter("listing_rows = 0")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *SESSION_KEY, *LISTING_ATTRIBUTES, "listing_rows"
    )


def count_publications_outside_listing(
    feed_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Count the feed rows dated outside all listing periods, per listed security and board."""
    daily_counts_df = (
        feed_df.filter("dt is not null").groupBy(*LISTING_KEY, "dt").count()
    )
    # Only the longest period per start date matters, which caps each key at one period per day.
    periods_df = (
        listings_df.groupBy(*LISTING_KEY, "listed_from")
        .agg(
            expr("if(any(listed_till is null), null, max(listed_till)) as listed_till")
        )
        .groupBy(*LISTING_KEY)
        .agg(collect_list(struct("listed_from", "listed_till")).alias("periods"))
    )
    in_period_expr = "dt between coalesce(period.listed_from, dt) and coalesce(period.listed_till, dt)"
    return (
        daily_counts_df.join(periods_df, list(LISTING_KEY))
        .filter(f"not exists(periods, period -> {in_period_expr})")
        .groupBy(*LISTING_KEY)
        .agg(
            F.sum("count").alias("outside_rows"),
            expr("int(count(*)) as outside_days"),
            F.min("dt").alias("first_day"),
            F.max("dt").alias("last_day"),
        )
    )
