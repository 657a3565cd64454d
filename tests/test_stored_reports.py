"""Test that reports built from stored silver match the named queries, which derive trips from the source data."""

import pytest

from farelake.catalog import all_queries, load_reference_sql
from farelake.plans.outcomes import StageFailed
from farelake.plans.silver import build_scratch_silver
from farelake.sources.trip_data import TripData
from farelake.stored_reports import STORED_REPORTS, build_stored_report
from tests.support import assert_same_rows, collect_rows, run_duckdb


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir):
    return build_scratch_silver(TripData(spark, awkward_dir))


@pytest.mark.parametrize("name", STORED_REPORTS)
def test_report_on_stored_silver_matches_named_query(
    spark, awkward_dir, loaded, concurrently, name
):
    def check(name):
        query = all_queries()[name]
        sql = load_reference_sql(query)
        expected = (
            run_duckdb(awkward_dir, sql).to_pylist()
            if sql
            else collect_rows(query(spark, awkward_dir))
        )
        report_df = build_stored_report(
            name, loaded, TripData(spark, awkward_dir).zones(), allow_missing=True
        )
        assert_same_rows(collect_rows(report_df), expected)

    concurrently(check)


def test_report_fails_on_missing_months_or_partially_published_write(lake, zones):
    with pytest.raises(StageFailed, match="2023-01 MISSING"):
        build_stored_report("zone_service_gaps", lake, zones)

    lake.files.write_json(f"{lake.silver.staging}/pending/stopped.json", {"moves": []})
    with pytest.raises(StageFailed, match="half published"):
        build_stored_report("zone_service_gaps", lake, zones, allow_missing=True)
