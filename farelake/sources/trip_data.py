"""Source tables and the derived views used as input to audits, reports and models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    Period,
    is_in_month,
    in_months,
)
from farelake.operators.cleaning import clean, get_tiebreak_columns, deduplicate_trips
from farelake.operators.conform import conform, with_calendar_columns
from farelake.schema import (
    FEED_TYPES,
    LANDING_TYPES,
    REISSUE_TYPES,
    to_ddl,
    with_utc_timestamps,
)
from farelake.session import configure
from farelake.sources.landing import LandingTable
from farelake.sources.zone_lists import read_zone_table

SOURCE_TYPES: dict[str, Mapping[str, str]] = {
    "landing_trips": LANDING_TYPES,
    "reissued_trips": REISSUE_TYPES,
    "trip_feed": FEED_TYPES,
    "zone_lookup": {
        "locationid": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
    "zone_csv_lines": {
        "released_on": "date",
        "line_no": "bigint",
        "line_text": "string",
    },
    "drifted_files": {
        "file_id": "bigint",
        "landing_year": "int",
        "landing_month": "int",
        "file_path": "string",
        "file_columns": "array<struct<column_name: string, column_type: string>>",
    },
    "drifted_rows": {"row_id": "bigint", "file_id": "bigint", "cells": "array<string>"},
}


class TripData:
    """Reader for the SOURCE_TYPES tables at `<folder>/<name>.parquet`. All views are lazy and persist nothing."""

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.period = period

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a source table with its raw column types."""
        return self._scan(name, SOURCE_TYPES[name])

    def table_in_utc(self, name: str) -> DataFrame:
        """Read a source table with timestamps interpreted as UTC, for jobs that don't store the raw values."""
        return self._scan(name, with_utc_timestamps(SOURCE_TYPES[name]))

    def landing(self) -> LandingTable:
        """Return the landing table with its schema inferred from the files, as the bronze stage reads it."""
        return LandingTable(self.spark.read.parquet(self.path("landing_trips")))

    def zones(self) -> DataFrame:
        """Read the approved zone lookup, which has unique IDs. Spark broadcasts it if its files are small enough."""
        return read_zone_table(
            self.spark, self.path("zone_lookup"), to_ddl(SOURCE_TYPES["zone_lookup"])
        )

    def records(self) -> DataFrame:
        """Return all landed records in the conformed schema, with their landing month."""
        return conform(self.table_in_utc("landing_trips"), *LANDING_MONTH)

    def expected_records(self) -> DataFrame:
        """Return the records whose landing month falls within the configured period."""
        return self.records().filter(in_months(self.period, LANDING_MONTH))

    def bronze_records(self) -> DataFrame:
        """Return expected records picked up within their landing month: the bronze rows, with silver column names."""
        return self.expected_records().filter(
            is_in_month("pickup_datetime", LANDING_MONTH)
        )

    def clean_records(self) -> DataFrame:
        """Return the bronze records that pass the cleaning rules, including duplicates."""
        return clean(self.bronze_records())

    def trips(self, *extra_columns: str) -> DataFrame:
        """Return deduplicated silver trips with the key, calendar columns and `extra_columns`, but no zone names."""
        return with_calendar_columns(
            deduplicate_trips(
                self.clean_records(), get_tiebreak_columns(*extra_columns)
            )
        )

    def _scan(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(column_types)).parquet(self.path(name))
