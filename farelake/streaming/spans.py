"""Time ranges covered by a micro-batch, used to prune partitions and filter rows when reading stored tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame

from farelake.functions.columns import alias_columns
from farelake.months import Month, month_of, month_serial
from farelake.sources.monthly_table import MonthlyTable, MonthSizes

# Above this limit, the closest ranges are merged. This keeps the predicate small and can only widen the scan.
MAX_RANGES = 8


@dataclass(frozen=True)
class TimeSpan:
    """Inclusive time ranges in epoch microseconds, with the batch's row count per month."""

    ranges: list[tuple[int, int]]
    sizes: MonthSizes

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str) -> TimeSpan:
        """Build the span covering `timestamp_col` from its daily minimum, maximum and row count."""
        daily_stats = df.groupBy(
            *alias_columns(
                year=f"year({timestamp_col})",
                month=f"month({timestamp_col})",
                day=f"day({timestamp_col})",
            )
        ).agg(
            *alias_columns(
                first=f"unix_micros(min({timestamp_col}))",
                last=f"unix_micros(max({timestamp_col}))",
                rows="count(*)",
            )
        )
        ranges, row_counts = [], Counter()
        for day in daily_stats.collect():
            ranges.append((day.first, day.last))
            row_counts[Month(day.year, day.month)] += day.rows
        return cls(_merge_ranges(ranges), row_counts)

    def __bool__(self) -> bool:
        return bool(self.ranges)

    @property
    def rows(self) -> int:
        return sum(self.sizes.values())

    @property
    def first(self) -> int:
        return self.ranges[0][0]

    @property
    def last(self) -> int:
        return self.ranges[-1][1]

    def aligned(self, width: int) -> TimeSpan:
        """Return the span expanded to whole buckets of `width` microseconds."""
        return self._with_ranges(
            (start - start % width, end - end % width + width - 1)
            for start, end in self.ranges
        )

    def widened(self, before: int = 0, after: int = 0) -> TimeSpan:
        return self._with_ranges(
            (start - before, end + after) for start, end in self.ranges
        )

    def holds(self, timestamp_col: str) -> str:
        """Return a SQL predicate that checks whether `timestamp_col` falls within the span."""
        return _any_of_sql(
            f"{timestamp_col} BETWEEN {_timestamp_sql(start)} AND {_timestamp_sql(end)}"
            for start, end in self.ranges
        )

    def read(self, table: MonthlyTable, timestamp_col: str) -> DataFrame:
        """Read the rows within the span from `table`, which must be partitioned by the month of `timestamp_col`."""
        partition_filter = _any_of_sql(
            f"{month_serial(table.month_columns)} BETWEEN {_month_serial_sql(start)} AND {_month_serial_sql(end)}"
            for start, end in self.ranges
        )
        return table.read().filter(
            f"{partition_filter} AND {self.holds(timestamp_col)}"
        )

    def _with_ranges(self, ranges: Iterable[tuple[int, int]]) -> TimeSpan:
        return replace(self, ranges=_merge_ranges(ranges))


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge `ranges` into at most MAX_RANGES, preserving the largest gaps. No input range may contain another."""
    sorted_ranges = sorted(ranges)
    if not sorted_ranges:
        return []
    gaps = [
        (prev[1], curr[0])
        for prev, curr in pairwise(sorted_ranges)
        if curr[0] > prev[1] + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [
        sorted_ranges[0][0],
        *(bound for gap in sorted(largest_gaps) for bound in gap),
        sorted_ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _any_of_sql(predicates: Iterable[str]) -> str:
    return f"({' OR '.join(predicates) or 'false'})"


def _timestamp_sql(micros: int) -> str:
    return f"timestamp_micros({micros})"


def _month_serial_sql(micros: int) -> str:
    return month_serial(month_of(_timestamp_sql(micros)))
