"""Count constraint violations in a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

DUPLICATE_KEY = "repeated_key"


def count_violations(
    df: DataFrame,
    violation_conditions: Mapping[str, str],
    unique_key: Sequence[str] = (),
) -> DataFrame:
    """Return one row with a count per violation, plus the duplicate count for ``unique_key``."""
    count_exprs = [
        f"count_if({condition}) as {name}"
        for name, condition in violation_conditions.items()
    ]
    if unique_key:
        distinct_count = f"count(distinct struct({', '.join(unique_key)}))"
        count_exprs.append(f"count(*) - {distinct_count} as {DUPLICATE_KEY}")
    return df.selectExpr(*count_exprs)
