"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for `select` or `agg`, using each keyword as the alias."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def identifier(name: str) -> str:
    """Quote a source column name so that dots and spaces are treated as part of the identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return `value` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def record(**fields: str) -> str:
    """Build a `named_struct` expression, using the keywords as field names."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator that explodes each input row into one row per record, with the record fields as columns."""
    return F.expr(f"inline(array({', '.join(record(**fields) for fields in records)}))")


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, preserving their order."""
    labels = ", ".join(
        f"IF({condition}, {text(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({labels}))"


def fingerprint(*values: str) -> str:
    """Build a 64-bit hash of `values`. xxhash64 skips nulls, so null flags are included to preserve their positions."""
    return f"xxhash64({', '.join(f'isnull({value}), {value}' for value in values)})"
