"""Test the generic operators against brute-force results, with hot keys, ties and nulls."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_seconds

from sessionbook.operators.as_of import forward_as_of_join
from sessionbook.operators.components import find_connected_components
from sessionbook.operators.constraints import count_violations
from sessionbook.operators.day_sets import collect_days_by_key
from sessionbook.operators.hot_keys import find_hot_keys
from sessionbook.operators.ids import assign_ids
from sessionbook.operators.joins import join_on, salted_join, small_lookup_join
from sessionbook.operators.ranking import rank_by_number
from sessionbook.sources.scratch import Scratch
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("hostile_settings")


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows are null-key duplicates; other keys have two rows."""
    return spark.range(0, 6_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, null, id div 3) as k"
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["k"])
    assert [
        row.k for row in skewed.filter(hot_keys.condition).distinct().collect()
    ] == [None]
    assert not find_hot_keys(skewed.dropna(), ["k"])


def test_hot_keys_and_id_buckets_scale_with_shuffle_partitions(spark, monkeypatch):
    for module in ("hot_keys", "ids"):
        monkeypatch.setattr(
            f"sessionbook.operators.{module}.shuffle_partitions", lambda _: 4_000
        )
    df = spark.range(100_000).selectExpr("greatest(id, 50) as k")
    assert len(find_hot_keys(df, ["k"]).slots) == 1
    with_ids_df = assign_ids(df.distinct(), ["k"], 0).rows
    assert "32000" in with_ids_df._jdf.queryExecution().analyzed().toString()
    assert with_ids_df.selectExpr("count(distinct id)", "max(id)").first() == (
        99_950,
        99_950,
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, skewed, how):
    lookup_df = spark.range(-50, 1_500).selectExpr("nullif(id, 0) as k", "-id as value")
    plain_df = join_on(skewed, lookup_df, ["k"], how)
    salted_df = salted_join(skewed, lookup_df, ["k"], how)
    assert_same_rows(salted_df, plain_df)
    assert (
        largest_partition_fraction(salted_df)
        < 0.2
        < 1 / 3
        < largest_partition_fraction(plain_df)
    )


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, skewed, capsys, max_rows, broadcast
):
    lookup_df = spark.range(10).selectExpr("nullif(id, 0) as k", "-id as value")
    joined_df = small_lookup_join(skewed, lookup_df, ["k"], max_rows)
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast
    assert_same_rows(joined_df, join_on(skewed, lookup_df, ["k"]))


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("groups", [(), ("g",)])
def test_rank_by_number_matches_brute_force(spark, groups, descending):
    rng = Random(1)
    numbers = [None, 0, 1, -1, 2**24 - 1, 2**24, 2**40, -(2**40), 2**63 - 1]
    rows = [
        (n, rng.choice([None, "hot", str(n % 40)]), rng.choice(numbers))
        for n in range(300)
    ]

    def sort_key(number):
        value = float("inf") if number is None else number
        return -value if descending else value

    expected = {
        n: 1
        + sum(sort_key(y) < sort_key(x) for _, h, y in rows if h == g or not groups)
        for n, g, x in rows
    }
    df = spark.createDataFrame(rows, "n int, g string, x long")
    ranked_df = rank_by_number(df, col("x"), "rank", groups, descending)
    assert dict(ranked_df.select("n", "rank").collect()) == expected


@pytest.mark.parametrize("split", [False, True])
def test_forward_as_of_join_picks_earliest_match_at_or_after_each_row(spark, split):
    rng = Random(2)
    left_rows = [
        (n, rng.choice([None, 1, 2, 3]), 30 * rng.randint(-40, 40)) for n in range(300)
    ]
    right_rows = [
        (n, rng.choice([None, 1, 2, 4]), 30 * rng.randint(-30, 30)) for n in range(60)
    ]
    expected = {
        n: min(
            [(t, m) for m, j, t in right_rows if j == k and t >= second],
            default=(None, None),
        )[1]
        for n, k, second in left_rows
    }
    schema = "n int, k int, second long"
    left_df = spark.createDataFrame(left_rows, schema)
    hot_keys = find_hot_keys(left_df.filter(f"{split} and k is distinct from 2"), ["k"])
    assert len(hot_keys.slots) == 3 * split
    joined_df = forward_as_of_join(
        left_df,
        spark.createDataFrame(right_rows, schema).selectExpr(
            "k", "struct(timestamp_seconds(second) as at, n) as mark"
        ),
        ["k"],
        timestamp_seconds("second"),
        hot_keys,
    )
    assert sorted(joined_df.select("n", "mark.n").collect()) == sorted(expected.items())


def test_ids_are_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("nullif(id, 0) as k")
    result = assign_ids(df, ["k"], 9_999_994_999)
    assert result.last_id == 9_999_999_999
    assert sorted(row.id for row in result.rows.collect()) == list(
        range(9_999_995_000, 10**10)
    )
    assert_same_rows(
        assign_ids(df.repartition(3), ["k"], 9_999_994_999).rows, result.rows
    )


def test_assign_ids_preserves_existing_ids(spark):
    df = spark.range(3).selectExpr("nullif(id, 0) as k")
    existing_ids_df = spark.createDataFrame(
        [(None, 5), (2, 9), (8, 7)], "k long, id long"
    )
    result = assign_ids(df, ["k"], 10, existing_ids_df)
    assert dict(result.rows.collect()) == {None: 5, 1: 11, 2: 9}
    assert result.last_id == 11


def test_collect_days_handles_block_boundaries_and_pre_epoch_dates(spark):
    offsets = (-65, -64, -1, 0, 62, 63, 64, 127, 40_000)
    days = [date(1970, 1, 1) + timedelta(days=offset) for offset in offsets]
    rows = [(1, dt) for dt in [*days[::-1], *days, None]] + [(2, None)]
    result_df = collect_days_by_key(
        spark.createDataFrame(rows, "k int, dt date"), ["k"]
    )
    assert dict(result_df.collect()) == {1: days}


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(3).sample(range(100, 220), 120)
    edges = [*zip(chain, chain[1:]), *((900, n) for n in range(500, 540))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    expected = {
        **dict.fromkeys(range(101, 220), 100),
        **dict.fromkeys([*range(501, 540), 900], 500),
        **dict.fromkeys([2, 3], 1),
    }
    with Scratch(spark) as scratch:
        roots = find_connected_components(
            spark.createDataFrame(edges, "a int, b int"), scratch
        ).collect()
    assert sorted(roots) == sorted(expected.items())


def test_count_violations_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (1, 2), (None, 2)], "a int, b int"
    )
    counts_df = count_violations(
        df, {"a_missing": "a is null", "b_range": "b > 9"}, ["a", "b"]
    )
    assert counts_df.first().asDict() == {
        "a_missing": 1,
        "b_range": 0,
        "repeated_key": 1,
    }
