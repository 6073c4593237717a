"""Test the data quality checks on hand-built cases."""

from sessionbook.quality.queries import calendar_closures, table_constraint_check
from sessionbook.schemas import HISTORY_SCHEMA
from tests.support.rows import RUN_TIME, day, feed_row, register_row, write_tables


def test_counts_one_violation_per_constraint(spark, tmp_path):
    violations = [{field.name: None} for field in HISTORY_SCHEMA if not field.nullable]
    violations += [
        {"securityid": "Ж" * 8},
        {"boardid": "B" * 11},
        {"shortname": "я" * 101},
    ]
    violations += [{"typecode": "t" * 26}, {"id_iss": 10**10}, {"tradingsession": -10}]
    violations += [{"id": -(10**11)}, {"register_id": 10**11}, {"is_traded": 12}]
    violations += [{"securityid": "TWICE"}] * 2
    rows = [
        register_row(n, f"S{n}", register_id=n, dt=RUN_TIME) | violation
        for n, violation in enumerate(violations)
    ]
    folder = write_tables(tmp_path, session_register=rows, session_history=rows)
    counts = table_constraint_check(spark, folder).collect()
    assert [row.violations for row in counts] == [1] * (15 + 17)


def test_closures_include_ongoing_outage_but_not_gap_covered_by_other_feed(
    spark, tmp_path
):
    covered_rows = [feed_row("A", offset, boardid="BRIDGED") for offset in (-7, -4, -1)]
    outage_rows = [feed_row(code, -8, boardid="SILENT") for code in "BC"]
    folder = write_tables(
        tmp_path,
        bond_evening=covered_rows[::2],
        bond_main=[covered_rows[1], *outage_rows],
    )
    assert calendar_closures(spark, folder).collect() == [
        ("bond", "SILENT", day(-8), None, 2)
    ]


def test_bond_maturing_before_inactivity_threshold_is_not_a_false_closure(
    spark, tmp_path
):
    maturity_offsets = {"PAST": -9, "THAT_DAY": -4, "DAY_AFTER": -3, "PERPETUAL": None}
    rows = [
        feed_row(code, -8, matdate=day(offset))
        for code, offset in maturity_offsets.items()
    ]
    folder = write_tables(tmp_path, bond_main=rows)
    assert calendar_closures(spark, folder).collect() == [
        ("bond", "MAIN", day(-8), None, 2)
    ]
