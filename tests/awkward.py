"""Edge-case rows for every source. All rows, including the corrupt ones, are synthetic."""

from kerbside.schemas import BRONZE_TRIPS, DROPOFF, MEASURES
from tests.rows import (
    parse_timestamp,
    make_csv_line,
    delivery,
    make_landed_trip,
    observation,
    make_response,
    result,
    make_trip,
    make_zone,
)

_TRIPS = [
    dict.fromkeys(BRONZE_TRIPS),
    dict.fromkeys(BRONZE_TRIPS),
    # Versions of one trip: exact duplicates, a later file, and a higher fare with no source file.
    make_trip(),
    make_trip(),
    make_trip(
        ingestion_time=parse_timestamp("2026-05-02"),
        source_file="/in/2026-04/trips.parquet",
    ),
    make_trip(
        ingestion_time=parse_timestamp("2026-05-03"), source_file=None, fare_amount=13.0
    ),
    # Ties on fare and time that can only be broken by the raw value of a later column.
    make_trip("2026-03-11 09:00:00", passenger_count=0, source_file=None),
    make_trip(
        "2026-03-11 09:00:00",
        passenger_count=None,
        source_file="/in/2026-05/trips.parquet",
    ),
    make_trip("2026-03-11 10:00:00", fare_amount=None, source_file=None),
    make_trip("2026-03-11 10:00:00", fare_amount=-5.0, ingestion_time=None),
    *(
        make_trip("2026-03-12 07:00:00", pu_location_id=zone)
        for zone in (0, 264, 265, 266, None, 2**40)
    ),
    # DST transitions: the skipped hour in March and the repeated hour in November.
    make_trip("2026-03-08 01:50:00", 4800),
    make_trip("2026-03-08 02:30:00", 2400),
    make_trip("2026-03-08 02:59:59", 1),
    make_trip("2025-11-02 00:50:00", 2400),
    make_trip("2025-11-02 01:30:00", 2400),
    # Timestamps just inside and just outside the valid date range.
    make_trip("2008-12-31 23:59:59"),
    make_trip("2009-01-01 00:00:00"),
    make_trip("2026-12-31 23:59:59"),
    make_trip("2027-01-01 00:00:00"),
    make_trip(None),
    make_trip(**{DROPOFF: None}),
    *(make_trip("2026-03-13 12:00:00", seconds) for seconds in (-1, 0, 86_400, 86_401)),
    *(
        make_trip("2026-03-14 12:00:00", total_amount=total)
        for total in (16.49, 16.51, 16.52, None)
    ),
    *(
        make_trip("2026-03-15 12:00:00", 396, trip_distance=miles)
        for miles in (11.0, 11.01, -1.0)
    ),
    make_trip(
        "2026-03-15 13:00:00", trip_distance=12_345_678.5, total_amount=20_000_000.0
    ),
    *(
        make_trip("2026-03-16 12:00:00", seconds, fare_amount=300.0, trip_distance=0.0)
        for seconds in (-5, 59, 60)
    ),
    make_trip("2026-03-17 12:00:00", payment_type=2, tip_amount=None),
    make_trip(
        "2026-03-17 13:00:00",
        payment_type=None,
        tip_amount=-1.0,
        extra=-1.0,
        vendor_id=None,
    ),
    make_trip(
        "2026-03-17 14:00:00",
        store_and_fwd_flag="y ",
        ratecode_id=7,
        trip_type=3,
        vendor_id=6,
    ),
    make_trip("2026-03-17 15:00:00", source_file=""),
    # A chain of clock-drifted timestamps across midnight, and a trip one second outside the tolerance.
    *(make_trip(f"2026-03-18 23:5{minute}:30") for minute in range(10)),
    make_trip("2026-03-19 00:00:30"),
    make_trip("2026-03-19 00:01:31"),
]

_LANDING = [
    make_landed_trip("/landing/trips_2026-03_a.parquet"),
    make_landed_trip("/other/trips_2026-03_a.parquet", passenger_count=1.5),
    make_landed_trip("/landing/TRIPS_2026-03_A.parquet", fare_amount=None),
    *(
        make_landed_trip("new.parquet", pickup="2026-06-03 10:00:00", ratecode_id=code)
        for code in (-1.9, 2_147_483_647.5, 2_147_483_648.0, -2_147_483_648.0, None)
    ),
    {
        "file_path": "/landing/hollow.parquet",
        "landed_at": parse_timestamp("2026-06-03"),
    },
]

_ARCHIVE = [
    make_trip() | {"dq_status": status, "qc_error_descriptions": issues}
    for status in ("PASS", "WARN", "FAIL", " FAIL", None)
    for issues in (
        None,
        [],
        ["FAIL:a", None, "FAIL:a"],
        ["FAIL:a", "FAIL:b"],
        ["fail:a", "WARN:b"],
    )
]

_ZONES = [
    make_zone(
        300, None, borough=" N/A ", zone_name="  ", service_zone="n/a", source_file=None
    ),
    make_zone(301, borough=" "),
    make_zone(None),
    make_zone(10, "2026-05-01", borough=None),
    make_zone(20, "2026-05-01", borough=" ", zone_name='Öre, "Old" Town'),
    make_zone(20, "2026-05-01", borough=" ", zone_name="\tTabbed"),
]

_WEATHER = [
    observation("2026-03-08T02:00:00Z", temperature_2m="2.675", rain="0.004"),
    observation(" 2026-03-09 05:00:00 ", temperature_2m="-1.005", weather_code="3e10"),
    observation("2026-03-09T00:45:00-05:30", temperature_2m="+1.5E1", month_text="003"),
    observation("2026-03-09T07:00:00-00:30", weather_code="-0.5", month_text="3"),
    observation(
        "2026-06-01T01:00:00+02:00", rain="NaN", visibility="1d", cloud_cover="\t5"
    ),
    observation(
        "2026-03-10T12:00:00Z", **dict.fromkeys(MEASURES), source_file_month="}{"
    ),
    *map(
        observation,
        ("2026-04-31T00:00:00Z", "2026-03-10T24:00:00Z", "2026-03-10", "  ", None),
    ),
]

_RESPONSES = [
    make_response(1, rain=[None] * 24),
    make_response(2, temperature_2m=[45.04] * 24),
    make_response(3, "2026-03-08", latitude=7.0, temperature_2m=None),
    make_response(4, "2026-03-08", rain=[]),
    make_response(5, "2026-03-08", interval_seconds=None),
    make_response(6, "2026-03-08", utc_offset_seconds=None),
    make_response(7, "2026-03-08", time_start=0, time_end=86_400),
    make_response(8, "2026-03-08", visibility=[1e-5, 2.5e7] * 12),
]

_DELIVERIES = [
    delivery(1, csv_text=""),
    delivery(2, csv_text="\r\n\n", file_name="grid_1.csv"),
    delivery(3, csv_text="", file_name="grid_1.csv"),
    delivery(4),
    delivery(5, make_csv_line("2026-03-01T00:00:00Z"), "cut,off"),
    delivery(
        6,
        *(
            make_csv_line("2026-03-01T00:00:00Z", value)
            for value in ("1", "", 'é"\\', "4")
        ),
        end="\r\n",
    ),
    delivery(
        7,
        make_csv_line("2026-03-01T00:00:00Z", "9"),
        "",
        make_csv_line(""),
        header="other,header",
    ),
    delivery(
        8,
        make_csv_line("2026-03-04T00:30:00Z", latitude=" 1.50"),
        make_csv_line("no clock"),
    ),
    delivery(
        9,
        *(make_csv_line(f"2026-03-0{day}T23:00:00Z", latitude="") for day in (1, 2, 4)),
    ),
]

_RESULTS = [
    # Consecutive failures spanning several days, including runs with the same start time.
    result("b", "2026-03-01 23:00:00", "FAIL", layer="raw"),
    result("a", "2026-03-01 23:00:00", "PASS", layer="raw"),
    result(
        "c",
        "2026-03-02 12:00:00",
        "FAIL",
        layer="raw",
        failed_rows=None,
        failed_pct=None,
    ),
    result("d", "2026-03-08 02:30:00", "FAIL", layer="raw"),
    result(
        "e",
        "2026-03-08 02:30:00",
        "FAIL",
        layer="raw",
        threshold_pct=0.0,
        failed_pct=None,
    ),
    result("e", "2026-03-08 02:30:00", "FAIL", layer="raw", table_name="fares"),
    result("f", "2026-03-08 02:30:00", "skipped", "other", layer="raw"),
    result("f", "2026-03-08 02:00:00", "WARN", "late", layer="raw"),
]

_RULES = [
    {
        "layer": "raw",
        "table_name": "elsewhere",
        "check_name": "has_rows",
        "blocking": True,
    },
    {"layer": "raw", "table_name": "rides", "check_name": "late", "blocking": True},
    {
        "layer": "raw",
        "table_name": "rides",
        "check_name": "has_rows",
        "threshold_pct": 5.0,
    },
    {
        "layer": "none",
        "table_name": "t",
        "check_name": "c",
        "rationale": "[provisional] Unrun.",
    },
]

ROWS_BY_SOURCE = {
    "taxi_trips": _TRIPS,
    "trip_landing": _LANDING,
    "archived_trips": _ARCHIVE,
    "taxi_zones": _ZONES,
    "weather_hourly": _WEATHER,
    "weather_responses": _RESPONSES,
    "weather_files": _DELIVERIES,
    "dq_results": _RESULTS,
    "dq_new_results": [result("e", "2026-02-01", "PASS", "other", layer="raw")],
    "dq_rules": _RULES,
}
