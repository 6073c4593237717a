"""Model tests: features against brute force, holdout accuracy, and data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from sessionbook.clock import DEFAULT_CLOCK
from sessionbook.models import queries
from sessionbook.models.reopening import predict_reopening
from sessionbook.models.volume import forecast_volumes
from sessionbook.schemas import ATTRIBUTES, SESSION_KEY
from sessionbook.sources.tables import Tables
from tests.support.compare import assert_same_rows, get_expected_result, to_records
from tests.support.rows import at, day, feed_row, write_tables

HELD_OUT_DAY, FORECAST_DAY = day(-30), day(-14)


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_days_by(folder, columns=SESSION_KEY):
    days_by_key = defaultdict(set)
    for row in to_records(get_expected_result("dated_feed_rows", folder)):
        days_by_key[tuple(row[name] for name in columns)].add(row["dt"])
    return {key: sorted(days) for key, days in days_by_key.items()}


def test_reopen_prediction_scores_exactly_the_inactive_sessions(spark, folder):
    expected = set()
    for key, days in group_days_by(folder).items():
        for cutoff in (HELD_OUT_DAY, day(0)):
            last_day = max((dt for dt in days if dt < cutoff), default=None)
            reopened = any(cutoff <= dt < cutoff + timedelta(days=28) for dt in days)
            if last_day and (cutoff - last_day).days > 3:
                expected.add(
                    (
                        cutoff,
                        *key,
                        last_day,
                        reopened if cutoff == HELD_OUT_DAY else None,
                    )
                )
    predictions = queries.reopen_prediction(spark, folder).collect()
    assert Counter(row[:-1] for row in predictions) == Counter(expected)
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_reopen_prediction_beats_constant_baseline_without_leakage(
    spark, medium_folder
):
    def predict_holdout(feed_df):
        scored_df = predict_reopening(feed_df, DEFAULT_CLOCK, HELD_OUT_DAY)
        scored_df = scored_df.filter("came_back is not null").orderBy(*SESSION_KEY)
        return np.array(scored_df.select("came_back", "probability").collect(), float).T

    feed_df = Tables(spark, medium_folder).feeds()
    labels, probabilities = predict_holdout(feed_df)
    assert np.mean((probabilities - labels) ** 2) < 0.7 * labels.var()
    _, past_only_probabilities = predict_holdout(
        feed_df.filter(feed_df.dt < HELD_OUT_DAY)
    )
    assert past_only_probabilities == pytest.approx(probabilities, abs=1e-9)


def test_actual_and_baseline_volumes_match_brute_force(spark, folder):
    volumes = Counter(
        (feed, board, dt)
        for (feed, board, *_), days in group_days_by(
            folder, ("feed", "boardid", *SESSION_KEY)
        ).items()
        for dt in days
    )
    weekdays = [day(offset) for offset in range(-28, 0) if day(offset).weekday() < 5]
    expected = [
        (
            *series,
            dt,
            volumes[*series, dt],
            sum(volumes[*series, d] for d in weekdays[:10]) / 10,
        )
        for series in {
            (feed, board) for feed, board, dt in volumes if dt < FORECAST_DAY
        }
        for dt in weekdays[10:]
    ]
    forecast = queries.board_volume_forecast(spark, folder).collect()
    assert sorted(row[:-1] for row in forecast) == sorted(expected)
    assert all(0 <= row.forecast_keys < float("inf") for row in forecast)


def test_forecast_beats_mean_baseline_without_leakage(spark, medium_folder):
    feed_df = Tables(spark, medium_folder).feeds()
    forecast_df = forecast_volumes(feed_df, FORECAST_DAY)
    error_exprs = (
        f"sum(abs({name} - actual_keys))" for name in ("forecast_keys", "baseline_keys")
    )
    model_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert model_error < baseline_error
    past_only_df = forecast_volumes(
        feed_df.filter(feed_df.dt < FORECAST_DAY), FORECAST_DAY
    )
    assert_same_rows(past_only_df.drop("actual_keys"), forecast_df.drop("actual_keys"))


def test_clusters_are_compact_and_use_expected_features(spark, folder):
    days_by_session = group_days_by(folder)
    rows = queries.session_activity_clusters(spark, folder).collect()
    assert len(rows) == len(days_by_session)
    for row in rows:
        days = days_by_session[row[:4]]
        span = (days[-1] - days[0]).days + 1
        max_gap = max(((b - a).days - 1 for a, b in pairwise(days)), default=0)
        inactive_days = min(max((day(0) - days[-1]).days, 0), 90)
        assert row[4:7] == pytest.approx(
            (len(days) / span, max_gap / span, inactive_days / 90)
        )

    points = np.array([row[4:7] for row in rows])
    labels = np.array([row[7] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * points.var(
        axis=0
    ).sum() * len(points)


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    folder = write_tables(
        tmp_path, bond_main=[feed_row(*row) for row in zip("ABC", (-1, -1, -50))]
    )
    clusters_df = queries.session_activity_clusters(spark, folder).select(
        "securityid", "cluster_id"
    )
    assert dict(clusters_df.collect()) == {"A": 0, "B": 0, "C": 1}


def test_anomaly_features_and_scores_on_edge_cases(spark, odd_folder):
    rows_by_session = defaultdict(list)
    for row in to_records(get_expected_result("feed_rows_with_lateness", odd_folder)):
        rows_by_session[tuple(row[name] for name in SESSION_KEY)].append(row)
    scores = queries.session_anomaly_scores(spark, odd_folder).collect()
    assert len(scores) == len(rows_by_session)
    for score in scores:
        rows = rows_by_session[score[:4]]
        assert (score.row_count, score.day_count) == (
            len(rows),
            len({row["dt"] for row in rows}),
        )
        assert score.late_rows == sum(row["lateness"] > 0 for row in rows)
        assert score.spellings == len(
            {tuple(row[name] for name in ATTRIBUTES) for row in rows}
        )
        log_gaps = np.log1p(
            [s.longest_pause for s in scores if s.boardid == score.boardid]
        )
        z_score = (np.log1p(score.longest_pause) - log_gaps.mean()) / max(
            log_gaps.std(), 0.25
        )
        assert score.gaps_score == pytest.approx(max(z_score, 0))
        assert score.gaps_score <= score.anomaly_score < float("inf")


def test_injected_anomalies_are_flagged_with_main_symptom(spark, tmp_path):
    offsets = range(-30, 0)
    rows = [feed_row(f"USUAL{n}", offset) for n in range(40) for offset in offsets]
    rows += [feed_row("gaps", offset) for offset in (-30, -1)]
    rows += [feed_row("repeats", offset) for offset in offsets] * 5
    rows += [feed_row("delays", offset, loaded_at=at(offset + 3)) for offset in offsets]
    rows += [
        feed_row("attributes", offset, shortname=str(offset)) for offset in offsets
    ]
    rows += [
        feed_row(f"RARE{n}", offset, boardid="THIN")
        for n in range(9)
        for offset in (-30, -1)
    ]
    scores_df = queries.session_anomaly_scores(
        spark, write_tables(tmp_path, bond_main=rows)
    )
    assert scores_df.count() == 53
    assert dict(
        scores_df.filter("flagged").select("securityid", "main_symptom").collect()
    ) == {symptom: symptom for symptom in ("gaps", "repeats", "delays", "attributes")}
