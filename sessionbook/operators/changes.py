"""Column-level diffs between two versions of a row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def diff_struct_fields(
    df: DataFrame, old_col: str, new_col: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per listed field that differs between the structs ``old_col`` and ``new_col``.

    The structs are replaced by ``column_name``, ``old_value`` and ``new_value``, with the values
    cast to strings. The comparison is null-safe.
    """
    field_structs = ", ".join(
        f"struct('{name}' as column_name, string({old_col}.{name}) as old_value,"
        f" string({new_col}.{name}) as new_value)"
        for name in fields
    )
    return (
        df.selectExpr("*", f"inline(array({field_structs}))")
        .filter("old_value is distinct from new_value")
        .drop(old_col, new_col)
    )
