"""Test that every named query with reference SQL returns the same rows as DuckDB."""

import pytest

from farelake.catalog import all_queries, load_reference_sql
from farelake.schema import LINEAGE_TYPES
from tests.support import DATA_DIRS, assert_matches_sql

# Columns that depend on the current time, message wording or model output. Other tests cover them.
EXCLUDED_COLUMNS = {
    "bronze_ingestion": list(LINEAGE_TYPES),
    "silver_transformation": [*LINEAGE_TYPES, "silver_processed_timestamp"],
    "silver_quality_checks": ["description"],
    "uncleaned_quality_checks": ["description"],
    "gold_daily_trip_summary": ["gold_processed_timestamp"],
    "gold_monthly_revenue_summary": ["gold_processed_timestamp"],
    "gold_zone_trip_summary": ["gold_processed_timestamp"],
    "run_report_history": ["validated_at_utc"],
    "trip_star_schema": ["trip_key", "code_key"],
    "trip_duration_prediction": ["predicted_minutes"],
    "generous_tip_prediction": ["probability"],
    "zone_demand_forecast": ["forecast_trips"],
    "rate_code_imputation": ["predicted_code", "filled_code"],
}


@pytest.mark.parametrize(
    "name", [name for name, query in all_queries().items() if load_reference_sql(query)]
)
@pytest.mark.parametrize("folder", DATA_DIRS)
def test_query_matches_reference_sql(spark, data_dirs, concurrently, folder, name):
    def check_query(folder, name):
        query = all_queries()[name]
        assert_matches_sql(
            query(spark, data_dirs[folder]),
            query,
            data_dirs[folder],
            EXCLUDED_COLUMNS.get(name, ()),
        )

    concurrently(check_query)
