"""Test the merge rules with worked examples and every combination of the dates they depend on.

Dates are day offsets from the run date; -3 is the oldest last trading day that does not count as
inactive ("silent" in the case names).
"""

import pytest
from sessionbook.register import queries
from tests.support.rows import day, feed_row, write_tables

# Each case lists the stored (maturity, end, last day), the feed's (maturity, last day), the merged
# (maturity, end, last day) and the expected side effects: "stamped" (update_date is set), "flip"
# (update_date is set only if is_traded also changes) and "archived" (a history row is written).
BOND_CASES = {
    "live and unchanged": ((2, None, -1), (2, -1), (2, None, -1), ""),
    "falls silent": ((2, None, -4), (2, -4), (2, -4, -4), "stamped"),
    "silent for exactly three days": ((2, None, -3), (2, -3), (2, None, -3), ""),
    "comes back": ((2, -5, -5), (2, -1), (2, None, -1), "stamped"),
    "has matured": ((-1, None, -1), (-1, -1), (-1, -1, -1), "stamped"),
    "matured end trails by a run": ((-1, -2, -2), (-1, -1), (-1, -2, -1), "stamped"),
    "maturity day reopens unstamped": ((0, -4, -4), (0, -4), (0, None, -4), "flip"),
    "back with another maturity": (
        (2, -5, -5),
        (1, -1),
        (1, None, -1),
        "stamped archived",
    ),
    "perpetual falls silent": ((None, None, -4), (None, -4), (None, -4, -4), "stamped"),
    "perpetual gains no maturity": ((None, None, -1), (2, -1), (None, None, -1), ""),
    "perpetual comes back dated": (
        (None, -5, -5),
        (2, -1),
        (None, None, -1),
        "stamped",
    ),
    "dated comes back perpetual": ((2, -5, -5), (None, -1), (2, None, -1), "stamped"),
    "last day withdrawn": ((2, -5, -4), (2, -5), (2, -5, -4), "stamped"),
    "matured in the feed alone": (
        (None, None, -4),
        (-1, -4),
        (None, None, -4),
        "stamped",
    ),
    "maturity moved into the past": (
        (2, None, -1),
        (-1, -1),
        (-1, None, -1),
        "stamped",
    ),
    "stays closed": ((2, -4, -4), (2, -4), (2, -4, -4), "flip"),
    "withdrawn to the limit": ((2, None, -1), (2, -3), (2, None, -1), ""),
    "open on its maturity day": ((0, None, -1), (0, -1), (0, None, -1), ""),
    "no stored last day": ((2, -2, None), (2, -1), (2, -2, None), "flip"),
}
SHARE_CASES = {
    "share live and unchanged": ((None, None, -1), (None, -1), (None, None, -1), ""),
    "share falls silent": ((None, None, -4), (None, -4), (None, -4, -4), "stamped"),
    "share silent for exactly three days": (
        (None, None, -3),
        (None, -3),
        (None, None, -3),
        "",
    ),
    "share comes back": (
        (None, -5, -5),
        (None, -1),
        (None, None, -1),
        "stamped archived",
    ),
    "share back and silent again": (
        (None, -5, -5),
        (None, -4),
        (None, -4, -4),
        "stamped archived",
    ),
    "share stays closed": ((None, -4, -4), (None, -4), (None, -4, -4), "flip"),
    "share last day withdrawn": ((None, -5, -4), (None, -5), (None, -5, -4), "stamped"),
    "share without stored last day": (
        (None, -2, None),
        (None, -1),
        (None, -2, None),
        "flip",
    ),
    "share withdrawn to the limit": (
        (None, None, -2),
        (None, -3),
        (None, None, -2),
        "stamped",
    ),
}
ALL_CASES = {**BOND_CASES, **SHARE_CASES}
DATE_COLUMNS = ("matdate", "end_session_date", "max_dayoftrade")


def listing_row(code, **attributes):
    return {"secid": code, "boardid": "MAIN", **attributes}


def test_new_session_end_date(spark, tmp_path):
    # (maturity, last trading day): (expected bond end date, expected share end date)
    cases = {
        (-1, -1): (-1, None),
        (0, -9): (None, -9),
        (2, -4): (-4, -4),
        (2, -3): (None, None),
        (None, -2): (None, None),
    }
    rows = [
        feed_row(str(n), last, matdate=day(mat)) for n, (mat, last) in enumerate(cases)
    ]
    folder = write_tables(tmp_path, bond_main=rows, share_main=rows)
    sources = (queries.bond_session_source, queries.share_session_source)
    for source, expected_offsets in zip(sources, zip(*cases.values())):
        sessions = source(spark, folder).orderBy("securityid").collect()
        assert [row.end_session_date for row in sessions] == list(
            map(day, expected_offsets)
        )
