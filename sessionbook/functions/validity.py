"""Validation checks for register values. Each maps a name to a condition true for invalid rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_join
from pyspark.sql.types import StructType

from sessionbook.functions.labels import all_matching_labels, any_condition_matches
from sessionbook.schemas import MAX_BYTES, MAX_MAGNITUDE, MAX_STORED_MAGNITUDE


def _build_range_checks(limits: Mapping[str, int]) -> dict[str, str]:
    return {
        f"{name}_range": f"{name} not between -{limit} and {limit}"
        for name, limit in limits.items()
    }


SIZE_CHECKS = {
    **{
        f"{name}_wide": f"octet_length({name}) > {limit}"
        for name, limit in MAX_BYTES.items()
    },
    **_build_range_checks(MAX_MAGNITUDE),
}

FEED_ROW_CHECKS = {
    "securityid_missing": "coalesce(securityid, '') = ''",
    "boardid_missing": "coalesce(boardid, '') = ''",
    "id_iss_missing": "id_iss is null",
    "dt_missing": "dt is null",
    **SIZE_CHECKS,
}


def build_null_checks(schema: StructType) -> dict[str, str]:
    """Return a null check for each non-nullable column in the schema."""
    required_columns = [field.name for field in schema if not field.nullable]
    return {f"{name}_missing": f"{name} is null" for name in required_columns}


def build_limit_checks(schema: StructType) -> dict[str, str]:
    """Return the byte length and numeric range checks for the register or history schema."""
    limits = {
        name: limit
        for name, limit in MAX_STORED_MAGNITUDE.items()
        if name in schema.names
    }
    return {**SIZE_CHECKS, **_build_range_checks(limits)}


def is_valid() -> Column:
    """Return whether a feed row passes all checks; never null."""
    return ~any_condition_matches(FEED_ROW_CHECKS)


def failed_check_names() -> Column:
    """Return the comma-separated names of the checks that a feed row fails."""
    return array_join(all_matching_labels(FEED_ROW_CHECKS), ",")
