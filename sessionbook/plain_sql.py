"""Reference implementations of the named queries in plain DuckDB SQL, used by the tests.

Each statement is stored in the ``sql`` folder of its query's package and favours clarity over
performance. The placeholders ``$run_time``, ``$run_day`` and ``$silent_before`` expand to values
from the clock. Any other ``$name`` expands to the SQL file of that name, in parentheses.
"""

import re
from pathlib import Path

from sessionbook.clock import DEFAULT_CLOCK, RunClock

# These statements leave the ids of new rows null, because id assignment order is not guaranteed.
QUERIES_WITHOUT_NEW_IDS = frozenset(
    {
        "initial_load",
        "bond_merge",
        "share_merge",
        "daily_actualization",
        "daily_history_append",
        "share_history_backfill",
    }
)

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a query has reference SQL; estimates, models and multi-run queries do not."""
    return name in _SQL_FILES


def render_plain_sql(name: str, clock: RunClock = DEFAULT_CLOCK) -> str:
    """Render a self-contained SQL statement that reads views named after the input tables."""
    literals = {
        "run_time": f"timestamptz '{clock.run_time.isoformat()}'",
        "run_day": f"date '{clock.run_day}'",
        "silent_before": f"date '{clock.silent_before}'",
    }

    def expand_placeholder(match: re.Match[str]) -> str:
        return literals.get(match[1]) or f"(\n{render_plain_sql(match[1], clock)})"

    return re.sub(
        r"\$(\w+)", expand_placeholder, _SQL_FILES[name].read_text(encoding="utf-8")
    )
