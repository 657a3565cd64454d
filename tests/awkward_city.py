"""Generate edge-case source tables. All data, including the corrupted text, is synthetic.

Values are drawn from small pools so that ties, duplicates and near-duplicates are common. Timestamps cluster around
hour, day, month and year boundaries, at offsets that match the thresholds of the rules under test.
"""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

from farelake.schema import CHARGES, RAW_TYPES
from tests.support import trip

MICROSECOND = 1e-6
BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2023-01-01",
        "2023-03-12 02:00",
        "2023-12-31 18:00",
        "2024-01-01",
        "2024-02-29",
        "2024-03-01",
        "2024-07-01",
        "2025-03-01 06:00",
        "2025-11-30",
        "2025-12-04",
        "2026-01-01",
    )
]
OFFSETS = [
    0,
    MICROSECOND,
    0.9,
    15,
    30,
    30 + MICROSECOND,
    60,
    90,
    300,
    300 + MICROSECOND,
    600,
    900,
    900 + MICROSECOND,
    1500,
    3600,
    21600,
    21601,
]
DURATIONS = (
    [300] * 6
    + [600] * 6
    + [330, 330 + MICROSECOND, 270, 900, 3600, 1, 0.2, 0, -5, 86400, 86400.5, 86401]
)
VALUE_POOLS = {
    "vendor_id": [1] * 8 + [2] * 3 + [None, 2**31, -(2**31)],
    "passenger_count": [1.0] * 6 + [2.0, 0.0, -0.0, None, nan],
    "trip_distance": [2.0] * 16
    + [1.0, 0.999999, 4.335, 50.0, 1e-9, 3e9, 0.0, -1.0, None, nan, inf],
    "rate_code_id": [1] * 8 + [2, 99, None, 2**40],
    "store_and_forward_flag": ["N"] * 5 + ["Y", "y", " N", "", None],
    "pickup_location_id": [1] * 12 + [2] * 5 + [3, 4, 5, 6, 77, -4, None, 2**32 + 1],
    "dropoff_location_id": [1] * 9 + [2] * 9 + [3, 4, 5, 78, -4, None, 2**32 + 2],
    "payment_type": [1] * 6 + [2, 2, None, 2**33],
    "tip_amount": [0.0, 2.0, 2.0, 1.999999, 0.201, 3.335, -1.0, 2e9, None, nan],
    "extra": [0.0] * 5 + [0.01, 0.010001, -0.005, -2.675, None, -inf],
    "airport_fee": [0.0, 1.75, -1.75, None, inf],
    "congestion_surcharge": [None],
}
FARES_AND_TOTALS = [(10.0, 12.0)] * 18 + [
    *[
        (1.005, 1.005),
        (10.1, 12.345),
        (10.4, 13.0),
        (0.0, 0.0),
        (-0.0, -0.0),
        (0.0, 3.0),
        (4e9, 4e9 + 0.5),
    ],
    *[
        (-0.01, 5.0),
        (5.0, -0.01),
        (None, 5.0),
        (5.0, None),
        (nan, 5.0),
        (5.0, inf),
        (None, -5.0),
    ],
]

ZONE_LOOKUP = [
    dict(zip(("locationid", "borough", "zone", "service_zone"), zone))
    for zone in (
        (1, "North", "Harbour", "Core"),
        (2, "South", "Runway", "Airfield"),
        (3, "North", "Harbour", "Core"),
        (4, "north", "Harbour ", "airfield"),
        (5, None, None, None),
        (6, None, "N/A", "Airfield"),
        (9, "Island", "Never Served", "Outer"),
    )
]
HEADER = "LocationID,Borough,Zone,service_zone"
OVERSIZED_LINE = "2,South,Runway" + ",x" * 30_000
RELEASES = {
    date(2023, 3, 12): [
        HEADER,
        "1,North,Harbour,Core",
        '"2","South","Runway, East",Airfield',
        "3,North",
        "",
        "   ",
    ],
    date(2024, 1, 1): [
        HEADER,
        "1,North,Quay,Core",
        "1,North,Harbour,Core",
        "003,North,,",
        "3,North",
        "x,a,b,c",
        ",,,",
    ],
    date(2024, 2, 29): [HEADER],
    date(2024, 3, 1): [
        HEADER,
        "3,North",
        " 4,a,b,c",
        "-4,a,b,c",
        "2147483648,a,b,c",
        "2,South,Run\\way,N/A",
    ],
    date(2025, 12, 4): [
        HEADER,
        "1,North,Harbour,Core,spare",
        '3,North,"",',
        "77, ,#1,c",
        OVERSIZED_LINE,
    ],
}
INVALID_NUMBERS = ["NaN", "Infinity", "1e999", "7d", "0x1F", "12,50", "1\n", "\t1"]
INVALID_CELLS = [None, "", " ", *INVALID_NUMBERS, "2023", "2023-02-30 00:00:00"]
EDGE_CASE_NUMBERS = [
    " 7.0 ",
    "+3",
    "-2.9",
    ".5",
    "4.",
    "1e1",
    "2147483647.5",
    "2147483648",
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    landing = _generate_records(rng, 1500)
    # One landing month has only out-of-month trips, and another has only rows that cleaning rejects.
    landing += [
        trip("2023-05-31", landing_month=6),
        trip("2023-08-09", trip_distance=0.0),
    ]
    files, rows = _generate_drifted_files(rng)
    return {
        "landing_trips": [*landing, trip(landing_month=13)],
        "reissued_trips": _generate_reissues(rng, landing),
        "trip_feed": _generate_feed(rng, landing),
        "zone_lookup": ZONE_LOOKUP,
        "zone_csv_lines": [
            {"released_on": release_date, "line_no": line_no, "line_text": line}
            for release_date, lines in RELEASES.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        "drifted_files": files,
        "drifted_rows": rows,
    }


def _generate_records(rng, count):
    records = []
    for _ in range(count):
        base_timestamp = rng.choice(BASE_TIMESTAMPS)
        pickup = base_timestamp + timedelta(
            seconds=rng.choice([1, -1]) * rng.choice(OFFSETS)
        )
        fare, total = rng.choice(FARES_AND_TOTALS)
        values = {name: rng.choice(pool) for name, pool in VALUE_POOLS.items()}
        record = trip(
            pickup,
            rng.choice(DURATIONS),
            fare_amount=fare,
            total_amount=total,
            **values,
        )
        faults = [
            {"landing_month": base_timestamp.month},
            {"tpep_pickup_datetime": None},
            {"tpep_dropoff_datetime": None},
        ]
        out_of_range_pickups = [
            {"tpep_pickup_datetime": datetime(year, 1, 1, 0, 0, 0, 5)}
            for year in (1400, 1969, 9999)
        ]
        record |= rng.choice([{}] * 60 + faults * 2 + out_of_range_pickups)
        reversal = {
            name: -record[name]
            for name in (*CHARGES, "total_amount")
            if record[name] is not None
        }
        duplicate_variants = [
            [{}],
            [{"tip_amount": 5.0}],
            [{"passenger_count": None}],
            [reversal],
            [reversal, reversal],
        ]
        records += [
            record,
            *(
                record | overrides
                for overrides in rng.choice([[]] * 10 + duplicate_variants)
            ),
        ]
    rng.shuffle(records)
    return records


def _generate_reissues(rng, landing):
    def make_delivery(year, month, delivery_day, rows):
        metadata = {
            "landing_year": year,
            "landing_month": month,
            "delivered_at": datetime(2026, 2, delivery_day, 0, 0, 0, delivery_day),
        }
        return [row | metadata for row in rows]

    corrections = [{}] * 5 + [
        {"tip_amount": None, "extra": 9.0},
        {"store_and_fwd_flag": "n"},
        {"fare_amount": 11.0},
    ]
    revised = [row | rng.choice(corrections) for row in landing if rng.random() < 0.8]
    return [
        *make_delivery(2024, 1, 1, revised[:300]),
        *make_delivery(2024, 1, 2, revised),
        *make_delivery(2024, 1, 3, [trip("2024-02-01")]),
        *make_delivery(2024, 2, 1, [trip("2024-02-10", trip_distance=0.0)]),
        *make_delivery(2024, 3, 1, [trip("2023-03-10"), trip(pickup_datetime=None)]),
        *make_delivery(2024, 9, 1, [trip("2024-09-10")] * 2),
        *make_delivery(2026, 1, 1, [trip("2026-01-10")]),
    ]


def _generate_feed(rng, landing):
    records = _generate_records(rng, 700) + rng.sample(landing, 300)
    delays = [
        0,
        -MICROSECOND,
        600,
        600,
        660.5,
        3900,
        4200,
        4201,
        7200,
        7200 + MICROSECOND,
        86400 + 600,
        86400 + 600 + MICROSECOND,
        3e6,
    ]
    messages = []
    for message_id, record in zip(rng.sample(range(-50, 5000), len(records)), records):
        received_at = (
            record["tpep_pickup_datetime"] or BASE_TIMESTAMPS[0]
        ) + timedelta(seconds=rng.choice(delays))
        messages.append(record | {"message_id": message_id, "received_at": received_at})
    return messages


def _generate_drifted_files(rng):
    typed_schema = [
        (name, sql_type.removesuffix("_ntz")) for name, sql_type in RAW_TYPES.items()
    ]
    string_schema = [(name.upper(), "string") for name, _ in reversed(typed_schema)]
    schemas = [
        typed_schema[:17],
        [
            *typed_schema[:18],
            ("Airport_fee", "double"),
            ("AIRPORT_FEE", "string"),
            ("a.b c", "blob"),
        ],
        None,
        string_schema,
        string_schema,
        typed_schema[1:],
        [typed_schema[0], *typed_schema[2:]],
        typed_schema,
    ]
    files, rows = [], []
    for month, columns in enumerate(schemas, start=1):
        file_columns = columns and [
            {"column_name": name, "column_type": sql_type} for name, sql_type in columns
        ]
        path = f"year=2023/month={month:02d}/trips.parquet"
        file_location = {
            "landing_year": 2023,
            "landing_month": month,
            "file_path": path,
        }
        files.append(
            {"file_id": 100 - month, "file_columns": file_columns, **file_location}
        )
        for _ in range(60 if columns and columns is not typed_schema else 0):
            record = trip(
                datetime(2023, month, 1)
                + timedelta(seconds=rng.choice([-1, *OFFSETS])),
                airport_fee=1.25,
            )
            cells = [
                _generate_cell(rng, record.get(name.lower()), sql_type)
                for name, sql_type in columns
            ]
            rows.append(
                {
                    "row_id": len(rows),
                    "file_id": 100 - month,
                    "cells": cells[: rng.choice([99] * 9 + [5])],
                }
            )
    return files, [*rows, {"row_id": -1, "file_id": 12345, "cells": []}]


def _generate_cell(rng, value, sql_type):
    if sql_type != "string" or rng.random() < 0.85:
        return str(value)
    edge_cases = (
        [f" {value.isoformat()}  ", f"{value:%Y-%m-%d} 24:00:00"]
        if isinstance(value, datetime)
        else EDGE_CASE_NUMBERS
    )
    return rng.choice(INVALID_CELLS + edge_cases * 2)
