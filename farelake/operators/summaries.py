"""Gold summary tables, rolled up from exact subtotals computed in a single scan of the trips."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farelake.functions.columns import alias_columns
from farelake.functions.exact import TOTAL_TYPE, exact_sum, merge_totals, round_to_cents
from farelake.months import PICKUP_MONTH
from farelake.schema import PICKUP_MONTH_TYPES, PICKUP_ZONE_NAMES, SILVER_TYPES

MEASURED_COLUMNS = (
    "total_amount",
    "fare_amount",
    "trip_distance",
    "trip_duration_minutes",
)
SUBTOTAL_TYPES = {
    "trips": "bigint",
    **{f"{name}_sum": TOTAL_TYPE for name in MEASURED_COLUMNS},
    **{f"{name}_count": "bigint" for name in MEASURED_COLUMNS},
}

# SQL expressions that derive the published measures from the subtotals.
MEASURES = {
    "total_revenue": round_to_cents("total_amount_sum"),
    **{
        f"avg_{name}": round_to_cents(f"{name}_sum", f"nullif({name}_count, 0)")
        for name in MEASURED_COLUMNS
    },
    "total_trip_distance": round_to_cents("trip_distance_sum"),
}


@dataclass(frozen=True)
class Summary:
    """Definition of a gold table: one row per month and `keys`, with the trip count and `measures`."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...] = tuple(MEASURES)

    @property
    def types(self) -> dict[str, str]:
        return {
            **{key: SILVER_TYPES[key] for key in self.keys},
            "total_trips": "bigint",
            **dict.fromkeys(self.measures, "double"),
            **PICKUP_MONTH_TYPES,
            "gold_processed_timestamp": "timestamp",
        }


DAILY = Summary("daily_trip_summary", ("pickup_date",))
MONTHLY = Summary("monthly_revenue_summary", ())
BY_ZONE = Summary(
    "zone_trip_summary",
    PICKUP_ZONE_NAMES,
    tuple(name for name in MEASURES if name != "total_trip_distance"),
)
GOLD_SUMMARIES = (DAILY, MONTHLY, BY_ZONE)


def compute_subtotals(trips: DataFrame, summaries: Iterable[Summary]) -> DataFrame:
    """Compute unrounded sums and counts at the finest grain required by `summaries`."""
    keys = dict.fromkeys(key for summary in summaries for key in summary.keys)
    sums = {f"{name}_sum": exact_sum(name) for name in MEASURED_COLUMNS}
    counts = {f"{name}_count": f"count({name})" for name in MEASURED_COLUMNS}
    return trips.groupBy(*PICKUP_MONTH, *keys).agg(
        *alias_columns(trips="count(*)", **sums, **counts)
    )


def roll_up(
    parts: DataFrame, summary: Summary, expected_months: DataFrame | None = None
) -> DataFrame:
    """Roll up the output of `compute_subtotals` to the grain of `summary`.

    A summary without keys also gets a row with 0 trips and null measures for each empty month in `expected_months`.
    """
    if expected_months is not None and not summary.keys:
        parts = parts.unionByName(expected_months, allowMissingColumns=True)
    sums = {f"{name}_sum": merge_totals(f"{name}_sum") for name in MEASURED_COLUMNS}
    counts = {f"{name}_count": f"sum({name}_count)" for name in MEASURED_COLUMNS}
    return (
        parts.groupBy(*PICKUP_MONTH, *summary.keys)
        .agg(*alias_columns(total_trips="coalesce(sum(trips), 0)", **sums, **counts))
        .selectExpr(
            *summary.keys,
            "total_trips",
            *(f"{MEASURES[name]} AS {name}" for name in summary.measures),
            *PICKUP_MONTH,
            "current_timestamp() AS gold_processed_timestamp",
        )
    )


def summarize(trips: DataFrame, summary: Summary) -> DataFrame:
    """Compute a single summary directly from trips."""
    return roll_up(compute_subtotals(trips, [summary]), summary)
