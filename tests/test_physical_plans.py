"""Test physical plan properties that results and timings on small tables do not reveal."""

import re

import pytest

from sessionbook.catalog import get_named_queries

QUERIES = get_named_queries()

pytestmark = pytest.mark.usefixtures("hostile_settings")


@pytest.fixture
def plan_of(spark, odd_folder, capsys):
    def explain_query(name, **query_kwargs):
        QUERIES[name](spark, odd_folder, **query_kwargs).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_feed_rows_are_partially_aggregated_without_sort_before_shuffle(plan_of):
    plan_operators = operators(plan_of("bond_session_source"))
    before_shuffle = plan_operators[: plan_operators.index("Exchange")]
    assert before_shuffle[-1] == "HashAggregate" and "Sort" not in before_shuffle


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("trace_security", "EqualTo(securityid,QLUMO)"),
        ("report_updated_on_day", "GreaterThanOrEqual(update_date"),
        ("report_open_maturing", "GreaterThan(matdate"),
    ],
)
def test_report_filters_are_pushed_down_to_every_scan(plan_of, name, pushed):
    plan = plan_of(name)
    assert plan.count(pushed) == operators(plan).count("Scan") > 0


@pytest.mark.parametrize(
    ("name", "scans"), [("job_status_report", 2), ("job_run_report", 1)]
)
def test_owner_and_job_filters_are_pushed_down(plan_of, name, scans):
    plan = plan_of(name, owner="data", job_name="SEND")
    assert (
        plan.count("EqualTo(owner,data)")
        == plan.count("EqualTo(job_name,SEND)")
        >= scans
    )


def test_unused_wide_text_column_is_pruned(plan_of):
    assert "shortname" not in plan_of("session_activity_spells")
