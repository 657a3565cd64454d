"""Running aggregates over groups that are too large for one task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_aggregate(
    df: DataFrame,
    agg_name: Literal["sum", "min", "max"],
    value: str,
    *,
    keys: Sequence[str],
    order: str,
    bucket: str,
    descending: bool = False,
    subtotals_from: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative (`running`, including ties) and whole-group (`overall`) aggregates of `value`.

    A plain window would sort each group in a single task. Instead, groups are split into buckets that are sorted
    independently. Each bucket starts with an extra offset row holding the aggregate of all preceding buckets.

    `order` must name a non-null column, and `bucket` must be a SQL expression that is non-decreasing in that column.
    Bucket subtotals require a second scan of `df`, unless `subtotals_from` provides a cheaper equivalent source.
    """
    agg_func = getattr(F, agg_name)
    sort_direction = F.desc_nulls_first if descending else F.asc_nulls_first
    bucket_exprs = ("*", f"{bucket} AS _bucket", f"{value} AS _value")

    group_window = Window.partitionBy(*keys).orderBy(sort_direction("_bucket"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        (subtotals_from or df)
        .selectExpr(*bucket_exprs)
        .groupBy(*keys, "_bucket")
        .agg(agg_func("_value").alias("_subtotal"))
        .select(
            *keys,
            "_bucket",
            agg_func("_subtotal").over(preceding_window).alias("_value"),
            agg_func("_subtotal").over(full_window).alias("_overall"),
        )
    )

    bucket_window = Window.partitionBy("_bucket", *keys).orderBy(sort_direction(order))
    return (
        df.selectExpr(*bucket_exprs)
        .unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "running": agg_func("_value").over(bucket_window),
                "overall": F.first("_overall").over(bucket_window),
            }
        )
        .filter(f"{order} IS NOT NULL")
        .drop("_bucket", "_value", "_overall")
    )
