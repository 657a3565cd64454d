"""Test that the star schema's fact and dimension keys are unique and stable across incremental loads."""

from farelake.months import Month
from farelake.plans import star_schema
from farelake.plans.partial_run import load_usable_months
from farelake.plans.star_schema import (
    DATES,
    TRIP_CODES,
    ZONES,
    fact_table,
    join_facts_to_dimensions,
    publish_star,
)
from farelake.sources.landing import LandingFolder
from tests.support import (
    list_data_files,
    write_landing_file,
    trip,
    collect_sorted_values,
)

JANUARY, MARCH = Month(2024, 1), Month(2024, 3)


def test_incremental_loads_add_members_and_preserve_keys_despite_hash_collisions(
    lake, zones, tmp_path, monkeypatch
):
    monkeypatch.setattr(star_schema, "HASH_BITS", 0)
    landing = LandingFolder(lake.spark, str(tmp_path / "landing"))

    def load_month(month, *trips):
        write_landing_file(landing.path, str(month), trips)
        load_usable_months(lake, landing, zones, [month])
        publish_star(lake, zones, [month]).raise_if_failed()
        return set(
            collect_sorted_values(
                join_facts_to_dimensions(lake),
                "pickup_date_key",
                "vendor_id",
                "code_key",
                "trip_key",
            )
        )

    january_trips = [
        trip("2024-01-30", vendor_id=2),
        trip("2024-01-30", vendor_id=None),
        trip("2024-01-31", vendor_id=2),
    ]
    first_keys = load_month(JANUARY, *january_trips)
    files_before = list_data_files(fact_table(lake).path)
    second_keys = load_month(MARCH, trip("2024-03-01 23:59:00", pickup_location_id=77))
    assert files_before < list_data_files(fact_table(lake).path)
    third_keys = load_month(JANUARY, trip("2024-01-30", vendor_id=1), *january_trips)

    assert (
        first_keys < second_keys < third_keys
        and len({trip_key for *_, trip_key in third_keys}) == 5
    )
    assert collect_sorted_values(TRIP_CODES.read(lake), "code_key", "vendor_id") == [
        (1, None),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_values(ZONES.read(lake), "zone_key", "zone") == [
        (1, "Harbour"),
        (2, "Runway"),
        (77, None),
    ]
    assert DATES.read(lake).count() == 2 + 29 + 2

    TRIP_CODES.write(lake, TRIP_CODES.read(lake), "append")
    assert [
        failure.error for failure in publish_star(lake, zones, [MARCH]).failures
    ] == ["the codes repeat a key"]
