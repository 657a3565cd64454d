"""Gap filling for daily and monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_with_zeros(
    series: DataFrame,
    keys: Sequence[str],
    time_column: str,
    last: str,
    first: str | None = None,
) -> DataFrame:
    """Add zero-filled rows for each group's missing `time_column` values, up to and including `last`.

    `series` must have at most one row per group and `time_column` (a date or integer), so the time range bounds the
    group size. `first` and `last` are SQL expressions. Without `first`, each group starts at its earliest row.
    """
    measures = [name for name in series.columns if name not in (*keys, time_column)]
    window = Window.partitionBy(*keys).orderBy(time_column)
    fill_range = f"sequence(IF(_previous IS NULL, {first or time_column}, {time_column}), coalesce(_next - 1, {last}))"
    return (
        series.withColumns(
            {
                "_previous": F.lag(time_column).over(window),
                "_next": F.lead(time_column).over(window),
            }
        )
        .selectExpr("*", f"explode({fill_range}) AS _step")
        .selectExpr(
            *keys,
            f"_step AS {time_column}",
            *(f"IF(_step = {time_column}, {name}, 0) AS {name}" for name in measures),
        )
    )
