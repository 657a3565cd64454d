"""Safe casts from landed values to silver types. Values that cannot be converted become null instead of raising."""

from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Spark's built-in casts also accept strings such as 'NaN', '7d' or a bare year, so validate the format first.
NUMBER_PATTERN = r"\A[+-]?+([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?+[0-9]++)?\z"
TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]++)?\z"
)


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite doubles with null (Spark orders NaN above infinity)."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def cast_number(value: str, target_type: str) -> str:
    """Cast a number to a finite double, or truncate it to an integer type."""
    return (
        finite_or_null(f"CAST({value} AS double)")
        if target_type == "double"
        else f"try_cast({value} AS {target_type})"
    )


def parse_text(value: str, target_type: str) -> str:
    """Parse a string as `target_type`, trimming spaces around numbers and timestamps."""
    if target_type == "string":
        return value
    if target_type.startswith("timestamp"):
        return f"try_cast({_match_or_null(value, TIME_PATTERN)} AS {target_type})"
    return cast_number(
        f"try_cast({_match_or_null(value, NUMBER_PATTERN)} AS double)", target_type
    )


def convert(value: str, source_type: DataType, target_type: str) -> str:
    """Convert a value from any source type to `target_type`: int, double, timestamp or string."""
    if isinstance(source_type, StringType):
        return parse_text(value, target_type)
    if isinstance(source_type, NumericType) and target_type in ("int", "double"):
        return cast_number(value, target_type)
    is_temporal = isinstance(source_type, TimestampType | TimestampNTZType | DateType)
    if target_type == "string" or (is_temporal and target_type == "timestamp"):
        return f"CAST({value} AS {target_type})"
    return f"CAST(NULL AS {target_type})"


def _match_or_null(value: str, pattern: str) -> str:
    return f"IF(trim({value}) RLIKE r'{pattern}', trim({value}), NULL)"
