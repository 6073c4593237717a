"""End-to-end CLI tests, from the initial load to warehouse reports."""

import pytest

from sessionbook.cli import main
from tests.support.rows import feed_row, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path):
    rows = [feed_row("EARLY", -9), feed_row("EARLY", -1), feed_row("LATE", -1)]
    return [
        write_tables(tmp_path / "input", share_main=rows),
        str(tmp_path / "warehouse"),
    ]


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    return run_cli


def test_initial_load_daily_run_and_reports(run, folders):
    load_output = run(
        "initial-load", *folders, "--run-time", "2022-04-28T10:00", "--incremental"
    )
    assert "1 rows inserted" in load_output
    daily_output = run(
        "daily", *folders, "--run-time", "2022-04-29T10:00", "--incremental"
    )
    assert (
        "share_history: 2 sessions, 1 matched, 1 rows inserted, 1 rows now"
        in daily_output
    )
    assert run("run-log", folders[1]).count("SUCCEEDED") == 2
    trace = run(
        "query", "trace_security", folders[1], "--security", "EARLY", "--board", "MAIN"
    )
    assert [
        trace.count(f"|{origin}") for origin in ("history", "register", "feed")
    ] == [1, 1, 2]
    assert "LATE" in run(
        "query", "report_updated_on_day", folders[1], "--day", "2022-04-29"
    )


def test_rebuild_excludes_withdrawn_day(run, folders):
    warehouse = folders[1]
    run("store-feed", *folders, "share_main")
    assert "withdrew 2 rows" in run(
        "withdraw-day", warehouse, "share_main", "2022-04-28"
    )
    output = run("rebuild", warehouse, warehouse)
    assert "EARLY" in output and "LATE" not in output


def test_list_shows_query_descriptions(run):
    assert "register_audit                  Register rows whose" in run("list")


def test_failed_run_exits_nonzero_and_prints_error(folders, capsys):
    assert main(["daily", *folders]) == 1
    assert "has no table session_register" in capsys.readouterr().err


def test_daily_run_repair_and_job_report_on_retained_feeds(run, folders):
    warehouse = folders[1]
    job_args = ("--owner", "DESK", "--job-name", "MORNING")
    run("retain-feeds", *folders, "2022-04-25")
    run("create-tables", warehouse)
    late_start_args = (
        "--planned-time",
        "2022-04-29T10:00",
        "--run-time",
        "2022-04-29T10:07",
    )
    assert "2 rows now" in run(
        "daily", warehouse, warehouse, *job_args, *late_start_args
    )
    assert "repair: 0 sessions" in run("repair", warehouse, warehouse)
    report = run("job-report", warehouse, *job_args)
    assert report.count("MORNING") == 2 and " 420|" in report and "repair" not in report


def test_sql_queries_restored_history_by_table_name(run, folders, tmp_path):
    run("initial-load", *folders, "--run-time", "2022-04-29T10:00")
    run("name-tables", folders[1], "from_the_command_line")
    assert "1 rows inserted" in run("restore-history", *folders)
    statement = "select securityid, end_session_date from session_history"
    assert "|EARLY     |2022-04-20" in run("sql", folders[1], statement)
    assert run("usage-report", folders[1]).count("SUCCEEDED") == 2


def test_lookups_by_security_board_and_key(run, folders):
    run("build-lookup", *folders)
    lookup_args = ("lookup", folders[1], "share_main", "EARLY")
    assert run(*lookup_args).count("EARLY") == 2
    assert run(*lookup_args, "--board", "MAIN", "--key", "1", "7").count("EARLY") == 2
    assert "EARLY" not in run(*lookup_args, "--board", "MAIN", "--key", "null", "7")
    assert run("refresh-lookup", *folders).count("kept, 0 rows written") == 7


def test_compacts_adopted_history(run, folders):
    run("adopt-tables", *folders)
    assert "1 folders became 0" in run("compact-history", folders[1])
