"""Conform raw column names and types to the silver schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.columns import identifier
from farelake.functions.convert import convert
from farelake.functions.times import PICKUP_DATE, TRIP_MINUTES, date_of
from farelake.schema import TRIP_COLUMNS

CALENDAR_COLUMNS = {
    "pickup_date": PICKUP_DATE,
    "dropoff_date": date_of("dropoff_datetime"),
    "pickup_year": f"year({PICKUP_DATE})",
    "pickup_month": f"month({PICKUP_DATE})",
    "pickup_day": f"day({PICKUP_DATE})",
    "trip_duration_minutes": TRIP_MINUTES,
}


def missing_columns(column_names: Iterable[str]) -> list[str]:
    """Return the required raw columns missing from `column_names`, ignoring case."""
    present = {name.lower() for name in column_names}
    return [
        column.raw_name
        for column in TRIP_COLUMNS
        if column.required and column.raw_name not in present
    ]


def build_conversion_exprs(schema: StructType) -> dict[str, str]:
    """Map each silver column to the SQL that derives it from the source `schema`. Missing columns become null."""
    fields = {field.name.lower(): field for field in reversed(schema.fields)}
    expressions = {}
    for column in TRIP_COLUMNS:
        field = fields.get(column.raw_name)
        expressions[column.name] = (
            convert(identifier(field.name), field.dataType, column.type)
            if field
            else f"CAST(NULL AS {column.type})"
        )
    return expressions


def conform(raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the nineteen trip columns with their silver names and types, followed by `extra_exprs`."""
    return raw_df.selectExpr(
        *(
            f"{sql} AS {name}"
            for name, sql in build_conversion_exprs(raw_df.schema).items()
        ),
        *extra_exprs,
    )


def with_calendar_columns(trips: DataFrame) -> DataFrame:
    """Add the pickup and dropoff dates, the pickup year, month and day, and the trip duration in minutes."""
    return trips.withColumns(
        {name: F.expr(sql) for name, sql in CALENDAR_COLUMNS.items()}
    )
