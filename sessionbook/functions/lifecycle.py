"""Merge rules for session end dates, column updates, update timestamps and archiving.

The rules are SQL expressions over ``old``, the register row before the merge, ``new``, the same
session as derived from the feeds, and the columns of ``RunClock.columns``. Every rule reads the
old values, never another rule's result, and a comparison with null counts as false.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from sessionbook.schemas import BOND, SHARE

_IS_OPEN = "old.end_session_date is null"
_IS_NOT_MATURED = "(new.matdate is null or new.matdate > run_day)"
_END_DATE_IF_INACTIVE = (
    "if(new.max_dayoftrade < silent_before, new.max_dayoftrade, null)"
)

# The end date of a session that has no register row yet. A bond stays open on its maturity date,
# because that day's data only arrives the next morning.
INITIAL_END_DATE = f"""
    case
        when {_IS_NOT_MATURED} then {_END_DATE_IF_INACTIVE}
        when new.matdate < run_day then new.max_dayoftrade
    end"""

# Maturity is read from the stored row, so a matured bond's end date lags its last day by one run.
_BOND_END_DATE = f"""
    case
        when old.matdate <= run_day then if(old.matdate < run_day, old.max_dayoftrade, null)
        when {_IS_NOT_MATURED} and old.max_dayoftrade is not null
            and ({_IS_OPEN} or old.max_dayoftrade != new.max_dayoftrade) then {_END_DATE_IF_INACTIVE}
        else old.end_session_date
    end"""

_SHARE_END_DATE = (
    f"if(old.max_dayoftrade is null, old.end_session_date, {_END_DATE_IF_INACTIVE})"
)

_ANY_DATE_CHANGED = " or ".join(
    f"new.{name} > old.{name} or isnull(new.{name}) != isnull(old.{name})"
    for name in ("max_lasttradedate", "listed_from", "listed_till")
)

# After days are deleted from the feeds, the row keeps its update_date only if this day is exactly
# the inactivity cutoff (silent_before), the oldest day that still counts as active.
_LAST_DAY_AFTER_DELETION = f"if({_IS_OPEN} and new.matdate is not null, new.max_dayoftrade, old.max_dayoftrade)"

# The reason a matched row's update_date is set to the run time, or 'kept' if it is unchanged. The
# first matching case wins, so an earlier 'kept' masks a change to is_traded.
UPDATE_REASON = f"""
    case
        when {_ANY_DATE_CHANGED} then 'dates'
        when new.matdate != old.matdate then 'maturity'
        when new.max_dayoftrade > old.max_dayoftrade then 'new_day'
        when {_IS_OPEN} and new.matdate <= run_day
            then if(new.matdate < run_day, 'matured', 'kept')
        when {_IS_OPEN} and new.max_dayoftrade = old.max_dayoftrade
            then if(new.max_dayoftrade < silent_before, 'silent', 'kept')
        when {_IS_NOT_MATURED} and new.max_dayoftrade < old.max_dayoftrade
            then if({_LAST_DAY_AFTER_DELETION} = silent_before, 'kept', 'shrunk')
        when new.is_traded != old.is_traded then 'flag'
        else 'kept'
    end"""

UPDATE_DATE = f"if({UPDATE_REASON} = 'kept', old.update_date, run_time)"


def _greatest_sql(name: str) -> str:
    return f"greatest(old.{name}, new.{name})"


def _greatest_if_not_null_sql(name: str) -> str:
    return f"nvl2(old.{name}, {_greatest_sql(name)}, null)"


def _overwrite_if_not_null_sql(name: str) -> str:
    return f"nvl2(old.{name}, coalesce(new.{name}, old.{name}), null)"


@dataclass(frozen=True)
class MergeRules:
    """Update and archive rules for the matched register rows of one asset class."""

    # Update expression per column; unlisted columns keep their originally inserted value.
    updates: Mapping[str, str]
    # Condition for copying the stored row to the history table before any update is applied.
    archive_if: str
    # Columns set to null in the archived copy.
    not_archived: tuple[str, ...] = ()


_COMMON_UPDATES = {
    "max_dayoftrade": _greatest_if_not_null_sql("max_dayoftrade"),
    "is_traded": _overwrite_if_not_null_sql("is_traded"),
    "listed_from": _greatest_sql("listed_from"),
    "listed_till": _greatest_sql("listed_till"),
    "update_date": UPDATE_DATE,
}

MERGE_RULES = {
    BOND: MergeRules(
        updates={
            **_COMMON_UPDATES,
            "matdate": _overwrite_if_not_null_sql("matdate"),
            "max_lasttradedate": _greatest_sql("max_lasttradedate"),
            "end_session_date": _BOND_END_DATE,
        },
        archive_if=f"""
            not {_IS_OPEN} and old.matdate > run_day and new.matdate != old.matdate
            and new.max_dayoftrade != old.max_dayoftrade""",
    ),
    SHARE: MergeRules(
        updates={**_COMMON_UPDATES, "end_session_date": _SHARE_END_DATE},
        archive_if=f"not {_IS_OPEN} and new.max_dayoftrade > old.max_dayoftrade",
        not_archived=("matdate", "max_lasttradedate"),
    ),
}
