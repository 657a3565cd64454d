"""Calendar months, the granularity of file ingestion, partition overwrites and failure reporting."""

from __future__ import annotations

import calendar
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import date_of

MonthColumns = tuple[str, str]

PICKUP_MONTH: MonthColumns = ("pickup_year", "pickup_month")
LANDING_MONTH: MonthColumns = ("landing_year", "landing_month")
RECEIVED_MONTH: MonthColumns = ("received_year", "received_month")


class Month(NamedTuple):
    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month in yyyy-MM format."""
        parsed = datetime.strptime(text, "%Y-%m")
        return cls(parsed.year, parsed.month)

    @classmethod
    def from_serial(cls, serial: int) -> Month:
        return cls(serial // 12, serial % 12 + 1)

    @property
    def serial(self) -> int:
        """Sequential month index; consecutive months differ by one."""
        return self.year * 12 + self.month - 1

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


@dataclass(frozen=True)
class Period:
    """An inclusive range of months. Iterating over it yields the months in order."""

    first: Month
    last: Month

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends in {self.last}, before it starts in {self.first}"
            )

    def __iter__(self) -> Iterator[Month]:
        return map(Month.from_serial, range(self.first.serial, self.last.serial + 1))

    @property
    def first_day(self) -> date:
        return date(*self.first, 1)

    @property
    def last_day(self) -> date:
        return date(*self.last, calendar.monthrange(*self.last)[1])

    def holds(self, timestamp: str) -> str:
        """Return a SQL predicate testing whether `timestamp` falls within the period."""
        return f"({timestamp} BETWEEN TIMESTAMP '{self.first_day}' AND TIMESTAMP '{self.last_day} 23:59:59.999999')"


DEFAULT_PERIOD = Period(Month(2023, 1), Month(2025, 12))


def month_of(timestamp: str) -> MonthColumns:
    """Return SQL expressions for the year and month of a timestamp or date."""
    return f"year({timestamp})", f"month({timestamp})"


def month_serial(columns: MonthColumns) -> str:
    """Return the SQL equivalent of `Month.serial`."""
    year, month = columns
    return f"({year} * 12L + {month} - 1)"


def is_in_month(timestamp: str, columns: MonthColumns) -> str:
    """Return a SQL predicate matching `timestamp` to the year and month `columns`; null if the timestamp is null."""
    year, month = columns
    return f"(year({date_of(timestamp)}) = {year} AND month({date_of(timestamp)}) = {month})"


def in_months(months: Iterable[Month], columns: MonthColumns = PICKUP_MONTH) -> str:
    """Return a SQL predicate matching any of `months`, in a form that allows partition pruning and Parquet pushdown."""
    year_column, month_column = columns
    months_by_year = defaultdict(list)
    for year, month in sorted(months):
        months_by_year[year].append(str(month))
    years_by_months = defaultdict(list)
    for year, month_numbers in months_by_year.items():
        years_by_months[", ".join(month_numbers)].append(str(year))
    predicates = [
        f"({year_column} IN ({', '.join(years)}) AND {month_column} IN ({month_numbers}))"
        for month_numbers, years in years_by_months.items()
    ]
    return f"({' OR '.join(predicates)})" if predicates else "false"


def count_by_month(
    df: DataFrame, columns: MonthColumns = PICKUP_MONTH
) -> dict[Month, int]:
    """Return the row count of each non-empty month. `columns` may also be SQL expressions, e.g. from `month_of`."""
    counts = df.groupBy(*map(F.expr, columns)).count()
    return {Month(year, month): count for year, month, count in counts.collect()}
