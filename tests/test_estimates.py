"""Check sketch-based approximate aggregations against exact DuckDB results."""

import pytest

from sessionbook.analytics import queries
from sessionbook.plain_sql import render_plain_sql
from tests.support.compare import connect


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(folder, select, clauses, rows="dated_feed_rows"):
    return (
        connect(folder)
        .sql(f"select {select} from ({render_plain_sql(rows)}) {clauses}")
        .fetchall()
    )


def collect_by_group(estimates_df):
    return {row[:2]: row[2:] for row in estimates_df.collect()}


def test_distinct_counts_are_within_five_percent(spark, folder):
    expected = exact(
        folder,
        """boardid, date_trunc('month', dt)::date as month_start, count(*),
           count(distinct securityid),
           count(distinct (securityid, boardid, tradingsession, id_iss))""",
        "group by cube (boardid, month_start)",
    )
    actual = collect_by_group(queries.approx_distinct_securities(spark, folder))
    assert len(actual) == len(expected)
    for board, month, row_count, *distinct_counts in expected:
        assert actual[board, month][0] == row_count
        assert actual[board, month][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_delay_quantiles_are_within_rank_error_bound(spark, folder):
    expected = exact(
        folder,
        """feed, date_trunc('month', dt)::date,
           list(floor(epoch(loaded_at) - epoch(dt + 1))::bigint)""",
        "group by all",
    )
    actual = collect_by_group(queries.approx_arrival_delays(spark, folder))
    assert len(actual) == len(expected)
    for feed, month, delays in expected:
        assert actual[feed, month][:3] == (len(delays), min(delays), max(delays))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[feed, month][3:]):
            assert estimate in delays
            assert sum(delay <= estimate for delay in delays) >= (
                quantile - 0.001
            ) * len(delays)
            assert sum(delay < estimate for delay in delays) <= (
                quantile + 0.001
            ) * len(delays)


def test_finds_all_heavy_hitters_and_excludes_infrequent_securities(spark, folder):
    expected = exact(
        folder,
        "feed, securityid, count(*), sum(count(*)) over (partition by feed)",
        "group by feed, securityid",
        rows="feed_union",
    )
    actual = collect_by_group(queries.approx_heavy_securities(spark, folder))
    assert actual and set(actual) <= {row[:2] for row in expected}
    for feed, code, row_count, feed_total in expected:
        if (feed, code) in actual:
            assert row_count >= 0.005 * feed_total
            assert actual[feed, code] == (
                feed_total,
                pytest.approx(row_count, abs=0.005 * feed_total),
            )
        else:
            assert row_count < 0.01 * feed_total
