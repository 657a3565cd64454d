"""Control totals of stored trips, used by the maintenance queries to report a table's contents after a change."""

from pyspark.sql import DataFrame

from farelake.functions.columns import alias_columns
from farelake.functions.exact import exact_sum, round_to_cents
from farelake.months import PICKUP_MONTH


def compute_silver_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Return silver_rows and total_revenue for each month that has trips, further grouped by `keys`."""
    totals = trips.groupBy(*PICKUP_MONTH, *keys).agg(
        *alias_columns(silver_rows="count(*)", revenue=exact_sum("total_amount"))
    )
    return totals.selectExpr(
        *PICKUP_MONTH,
        *keys,
        "silver_rows",
        f"{round_to_cents('revenue')} AS total_revenue",
    )
