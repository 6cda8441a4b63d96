"""Test data factories. Each row factory returns valid defaults that tests can override."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.schemas import DROPOFF, MEASURES, PICKUP
from kerbside.sources.inline import create_inline_df
from kerbside.sources.inputs import INPUT_SCHEMAS
from kerbside.sources.weather_csv import HEADER


def parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def make_df(schema: schemas.Schema, rows: list[dict]) -> DataFrame:
    row_values = ([row.get(name) for name in schema] for row in rows)
    return create_inline_df(SparkSession.active(), row_values, schema)


def bronze_trips(*rows: dict) -> DataFrame:
    return make_df(schemas.BRONZE_TRIPS, list(rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as tuples (scalars for one column), sorted with nulls first."""
    rows = df.selectExpr(*columns).collect()
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in sorted_rows]


def write_source_file(folder: Path, source: str, rows: list[dict]) -> None:
    """Add a Parquet file to an input source atomically, so streams never read a partial file."""
    source_dir = folder / f"{source}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(
        make_df(INPUT_SCHEMAS[source], rows).toArrow(), source_dir / f"_{file_name}"
    )
    (source_dir / f"_{file_name}").rename(source_dir / file_name)


def make_trip(
    pickup: str | None = "2026-03-10 08:05:00", seconds: int = 600, **overrides
) -> dict:
    start = parse_timestamp(pickup)
    return {
        "vendor_id": 2,
        PICKUP: start,
        DROPOFF: start and start + timedelta(seconds=seconds),
        "store_and_fwd_flag": "N",
        "ratecode_id": 1,
        "pu_location_id": 10,
        "do_location_id": 20,
        "passenger_count": 1,
        "trip_distance": 3.0,
        "fare_amount": 12.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 16.5,
        "payment_type": 1,
        "trip_type": 1,
        "congestion_surcharge": 0.0,
        "cbd_congestion_fee": 0.0,
        "ingestion_time": parse_timestamp("2026-04-01 06:00:00"),
        "source_file": "trips_2026-03_a.parquet",
    } | overrides


def make_landed_trip(path: str, **overrides) -> dict:
    row = {
        schemas.SOURCE_COLUMN_NAMES.get(name, name): value
        for name, value in make_trip(**overrides).items()
    }
    return row | {
        "file_path": path,
        "landed_at": parse_timestamp("2026-06-02 09:00:00"),
    }


def make_zone(
    location_id: int | None, ingested_at: str | None = "2026-02-01", **overrides
) -> dict:
    return {
        "location_id": location_id,
        "borough": "Highmere",
        "zone_name": f"Zone {location_id}",
        "service_zone": "Core Ring",
        "ingestion_time": parse_timestamp(ingested_at),
        "source_file": "/landing/zones.csv",
    } | overrides


def observation(date_text: str | None, **overrides) -> dict:
    return {
        "date_text": date_text,
        **dict.fromkeys(MEASURES, "1.0"),
        "month_text": date_text and date_text[:7],
        "ingestion_timestamp": parse_timestamp("2026-06-10 06:00:00"),
        "source_file_month": "station.csv",
    } | overrides


def make_response(response_id: int, day: str = "2026-03-01", **overrides) -> dict:
    start = (date.fromisoformat(day) - date(1970, 1, 1)).days * 86_400
    return {
        "response_id": response_id,
        "fetched_at": parse_timestamp("2026-06-01"),
        "latitude": 1.5,
        "longitude": -2.25,
        "start_date": date.fromisoformat(day),
        "end_date": date.fromisoformat(day),
        "utc_offset_seconds": 0,
        "time_start": start,
        "time_end": start + 86_400,
        "interval_seconds": 3600,
        **{name: [hour / 7 for hour in range(24)] for name in MEASURES},
    } | overrides


def make_csv_line(
    date_text: str, temperature: str = "5.0", latitude: str = "1.50"
) -> str:
    return (
        f"{date_text},{temperature},4,10,0,3,50,9000,6,9,2026-03,{latitude},-2.25,test"
    )


def delivery(
    delivery_id: int, *lines: str, header: str = HEADER, end: str = "\n", **overrides
):
    return {
        "delivery_id": delivery_id,
        "file_name": f"grid_{delivery_id}.csv",
        "landed_at": parse_timestamp("2026-06-01") + timedelta(minutes=delivery_id),
        "csv_text": end.join([header, *lines]) + end,
    } | overrides


def result(
    run_id: str, run_ts: str, status: str, check_name: str = "has_rows", **overrides
) -> dict:
    failed_rows = {"PASS": 0, "WARN": 2}.get(status, 50)
    return {
        "run_id": run_id,
        "run_ts": parse_timestamp(run_ts),
        "layer": "bronze",
        "table_name": "rides",
        "check_category": "validity",
        "check_name": check_name,
        "failed_rows": failed_rows,
        "total_rows": 100,
        "failed_pct": float(failed_rows),
        "threshold_pct": 5.0,
        "status": status,
    } | overrides
