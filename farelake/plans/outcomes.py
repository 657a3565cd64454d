"""Per-month outcome reporting and failure isolation for pipeline stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from farelake.months import Month
from farelake.sources.month_folders import SPARK_ERRORS, Inventory, summarize_error

log = logging.getLogger(__name__)


class Status(StrEnum):
    OK = "OK"
    MISSING = "MISSING"
    UNREADABLE = "UNREADABLE"
    EMPTY = "EMPTY"
    BAD_SCHEMA = "BAD_SCHEMA"
    CHECKS_FAILED = "CHECKS_FAILED"
    ERROR = "ERROR"


# Failure statuses that indicate a month has no input data, as opposed to data that failed to process.
NO_DATA = (Status.MISSING, Status.EMPTY)


@dataclass(frozen=True)
class MonthOutcome:
    """The result of processing one month. `facts` holds metadata such as row counts and the output path."""

    month: Month
    status: Status = Status.OK
    error: str | None = None
    facts: Mapping[str, object] = field(default_factory=dict)

    def as_dict(self) -> dict:
        error = {"error": self.error} if self.error else {}
        return {
            **self.month._asdict(),
            "status": str(self.status),
            **self.facts,
            **error,
        }


@dataclass(frozen=True)
class StageReport:
    """The outcomes of one stage. `facts` holds stage-level metadata such as the batch ID or log path."""

    stage: str
    outcomes: Sequence[MonthOutcome]
    facts: Mapping[str, object] = field(default_factory=dict)

    @property
    def successes(self) -> list[MonthOutcome]:
        return _sort_by_month(
            outcome for outcome in self.outcomes if outcome.status is Status.OK
        )

    @property
    def failures(self) -> list[MonthOutcome]:
        return _sort_by_month(
            outcome for outcome in self.outcomes if outcome.status is not Status.OK
        )

    @property
    def good_months(self) -> list[Month]:
        """The months with no failed outcomes."""
        return sorted(
            {outcome.month for outcome in self.successes}
            - {outcome.month for outcome in self.failures}
        )

    def raise_if_failed(self, tolerate: Collection[Status] = ()) -> StageReport:
        """Raise `StageFailed` for any failure status not in `tolerate`. Successful months are not rolled back."""
        if any(outcome.status not in tolerate for outcome in self.failures):
            raise StageFailed(self)
        return self

    def as_dict(self) -> dict:
        return {
            "stage": self.stage,
            **self.facts,
            "successful_months": [outcome.as_dict() for outcome in self.successes],
            "failed_months": [outcome.as_dict() for outcome in self.failures],
        }


Stage = Callable[[Sequence[Month]], StageReport]


class StageFailed(RuntimeError):
    """Raised when a stage has attempted every month and at least one failed."""

    def __init__(self, report: StageReport) -> None:
        causes = "; ".join(
            f"{outcome.month} {outcome.status}: {outcome.error}"
            for outcome in report.failures
        )
        super().__init__(f"the {report.stage} stage failed: {causes}")
        self.report = report


def get_inventory_failures(inventory: Inventory) -> list[MonthOutcome]:
    """Return a failed outcome for each missing or unreadable month, without reading any rows."""
    return [
        *(
            MonthOutcome(month, Status.MISSING, "no data file for the month")
            for month in inventory.missing
        ),
        *(
            MonthOutcome(month, Status.UNREADABLE, error)
            for month, error in inventory.unreadable.items()
        ),
    ]


def isolate_failures(
    months: Sequence[Month],
    process_batch: Callable[[Sequence[Month]], list[MonthOutcome]],
) -> list[MonthOutcome]:
    """Process `months` as one batch. On a Spark error, bisect and retry to isolate the failing months.

    Corruption inside a file is only detected at scan time, and having Spark ignore corrupt files would silently drop rows.
    """
    if not months:
        return []
    try:
        return process_batch(months)
    except SPARK_ERRORS as error:
        cause = summarize_error(error)
    log.warning("processing %s to %s failed: %s", months[0], months[-1], cause)
    if len(months) == 1:
        return [MonthOutcome(months[0], Status.ERROR, cause)]
    midpoint = len(months) // 2
    return isolate_failures(months[:midpoint], process_batch) + isolate_failures(
        months[midpoint:], process_batch
    )


def _sort_by_month(outcomes: Iterable[MonthOutcome]) -> list[MonthOutcome]:
    return sorted(outcomes, key=lambda outcome: outcome.month)
