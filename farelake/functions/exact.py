"""Sums of amounts and distances that are exact to six decimal places, and therefore independent of partitioning.

Casting every double to a decimal would cost a string conversion per value. Instead, values are scaled to integer
millionths and summed as longs. Only magnitudes of a billion or more, where scaling could lose precision, are cast.

A *total* is a struct. `exact` is the sum as a decimal(38, 6). `beyond` is the floating-point sum of any values too
large for that type, tracked separately so that an extreme outlier neither overflows the sum nor gets dropped. `rough` is
the floating-point sum of all values, used only if the exact sum overflows. All are null if there is no non-null input.
"""

from collections.abc import Mapping

from farelake.functions.columns import record

DECIMAL = "decimal(38, 6)"
TOTAL_TYPE = f"struct<exact: {DECIMAL}, beyond: double, rough: double>"
LONG_SUM_LIMIT = "1e9"
DECIMAL_SUM_LIMIT = "9e31"


def exact_sum(value: str, weight: str | None = None) -> str:
    """Build an aggregate that sums a double column into a total struct, optionally weighted by `weight`."""
    weight_suffix = f" * {weight}" if weight else ""
    fits_decimal = f"abs({value}{weight_suffix}) < {DECIMAL_SUM_LIMIT}"
    integer_sum = f"sum(({_to_micros(value)} DIV 1000000){weight_suffix})"
    fraction_sum = f"sum(({_to_micros(value)} % 1000000){weight_suffix})"
    is_large = f"abs({value}) >= {LONG_SUM_LIMIT} AND {fits_decimal}"
    # FILTER avoids decoding and encoding the decimal sum on every row. IF keeps the cast from running before the filter.
    large_sum = f"try_sum(IF({is_large}, try_cast({value} AS {DECIMAL}){weight_suffix}, 0)) FILTER (WHERE {is_large})"
    return record(
        exact=f"try_add({integer_sum} + {fraction_sum} * 0.000001BD, IF(bool_or({is_large}), {large_sum}, 0))",
        beyond=f"sum(IF({fits_decimal}, 0, {value}{weight_suffix}))",
        rough=f"sum({value}{weight_suffix})",
    )


def merge_totals(total: str) -> str:
    """Build an aggregate that merges a column of total structs into one."""
    return record(
        exact=f"IF(count({total}.exact) = count({total}.rough), try_sum({total}.exact), NULL)",
        beyond=f"sum({total}.beyond)",
        rough=f"sum({total}.rough)",
    )


def total_to_double(total: str) -> str:
    """Convert a total struct to a double."""
    return f"coalesce(double({total}.exact) + {total}.beyond, {total}.rough)"


def round_to_cents(total: str, divisor: str = "1") -> str:
    """Round a total, or a mean if `divisor` is given, half up to two decimal places.

    The sum is first rounded to a multiple of `divisor` cents, so the division is exact and avoids double rounding.
    """
    shifted = (
        f"try_add({total}.exact, IF({total}.exact < 0, -0.005BD, 0.005BD) * {divisor})"
    )
    rounded = f"double(({shifted} - {shifted} % (0.01BD * {divisor})) / {divisor})"
    return f"coalesce(IF({total}.beyond = 0, {rounded}, NULL), {total_to_double(total)} / {divisor})"


def exact_linear_combination(terms: Mapping[str, int]) -> str:
    """Build a row-wise sum of values times their integer factors, exact to six decimal places. Nulls count as 0."""
    null_safe_terms = {
        f"coalesce({value}, 0D)": factor for value, factor in terms.items()
    }
    within_long_limit = " AND ".join(
        f"abs({value}) < {LONG_SUM_LIMIT}" for value in null_safe_terms
    )
    abs_sum = " + ".join(
        f"abs({factor} * {value})" for value, factor in null_safe_terms.items()
    )
    long_sum = " + ".join(
        f"{factor} * {_to_micros(value)}" for value, factor in null_safe_terms.items()
    )
    decimal_sum = " + ".join(
        f"{factor} * try_cast({value} AS {DECIMAL})"
        for value, factor in null_safe_terms.items()
    )
    double_sum = " + ".join(
        f"{factor} * {value}" for value, factor in null_safe_terms.items()
    )
    return f"""CASE WHEN {within_long_limit} THEN ({long_sum}) / 1e6
                    WHEN {abs_sum} < {DECIMAL_SUM_LIMIT} THEN double({decimal_sum}) ELSE {double_sum} END"""


def _to_micros(value: str) -> str:
    return f"CAST(IF(abs({value}) < {LONG_SUM_LIMIT}, {value} * 1e6 + signum({value}) * 5e-1, 0) AS bigint)"
