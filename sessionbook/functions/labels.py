"""Build label columns from mappings of label to SQL condition. A null condition counts as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def first_matching_label(conditions: Mapping[str, str], default: str) -> Column:
    """Return the label of the first matching condition, or ``default`` if none matches."""
    cases = " ".join(
        f"when {condition} then '{label}'" for label, condition in conditions.items()
    )
    return expr(f"case {cases} else '{default}' end")


def all_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array of the labels of all matching conditions, in the order given."""
    labels = ", ".join(
        f"if({condition}, '{label}', null)" for label, condition in conditions.items()
    )
    return expr(f"array_compact(array({labels}))")


def any_condition_matches(conditions: Mapping[str, str]) -> Column:
    """Return whether at least one condition matches; never null."""
    predicate = " or ".join(f"({condition})" for condition in conditions.values())
    return expr(f"coalesce({predicate}, false)")
