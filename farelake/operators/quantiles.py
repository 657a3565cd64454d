"""Exact quantiles for large groups, computed from value counts instead of collected lists of values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import materialize_lookup, join_null_safe
from farelake.operators.running import with_running_aggregate

# Log-scale buckets: values within about 0.1% of each other share a bucket, regardless of magnitude.
BUCKETS_PER_LOG_UNIT = 1024


def rank_values(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    *aggregates: Column,
    weight: str = "1",
) -> DataFrame:
    """Return one row per group and distinct `value`, with its count (`copies`), any extra `aggregates`, and its rank.

    `running` is the cumulative count in ascending order (the value's highest rank) and `overall` is the group size.
    Values must not be null or NaN. Each row counts `weight` times.
    """
    histogram = rows.groupBy(*keys, value).agg(
        F.expr(f"sum({weight}) AS copies"), *aggregates
    )
    return with_running_aggregate(
        histogram, "sum", "copies", keys=keys, order=value, bucket=_band(value)
    )


def rank_few_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank a low-cardinality column, such as whole seconds in a day, with fewer shuffles than `rank_values`."""
    running_window = Window.partitionBy(*keys).orderBy(value)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_columns = {
        "running": F.sum("copies").over(running_window),
        "overall": F.sum("copies").over(full_window),
    }
    return (
        rows.groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
        .withColumns(rank_columns)
    )


def select_percentile(
    rows: DataFrame, keys: Sequence[str], value: str, percentile: int
) -> DataFrame:
    """Return each group's size (`overall`) and the `value` at rank ceil(n * percentile / 100). Scans `rows` twice.

    Bucket counts locate the bucket containing that rank, so only the values in that bucket are shuffled and sorted.
    """
    bucketed_df = rows.selectExpr(*keys, value, f"{_band(value)} AS _band")
    scaled_rank = f"overall * {percentile}"
    target_buckets = (
        rank_few_values(bucketed_df, keys, "_band")
        .filter(
            f"(running - copies) * 100 < {scaled_rank} AND running * 100 >= {scaled_rank}"
        )
        .selectExpr(*keys, "_band", "running - copies AS _below", "overall AS _size")
    )
    candidates = join_null_safe(
        bucketed_df, materialize_lookup(target_buckets), [*keys, "_band"]
    )
    return (
        rank_few_values(candidates, [*keys, "_below", "_size"], value)
        .withColumns(
            {"running": F.col("running") + F.col("_below"), "overall": F.col("_size")}
        )
        .groupBy(*keys, "_below", "overall")
        .agg(F.expr(value_at_percentile(value, percentile)).alias(value))
        .drop("_below")
    )


def value_at_percentile(value: str, percentile: int) -> str:
    """Return a SQL aggregate over ranked values that selects the value at rank ceil(n * percentile / 100)."""
    return f"min(IF(running * 100 >= overall * {percentile}, {value}, NULL))"


def median(value: str) -> str:
    """Return a SQL aggregate for the median of ranked values, averaging the two middle values if the count is even."""
    return f"({value_at_percentile(value, 50)} / 2 + min(IF(running * 2 > overall, {value}, NULL)) / 2)"


def _band(value: str) -> str:
    return f"rint(signum({value}) * log1p(abs({value})) * {BUCKETS_PER_LOG_UNIT})"
