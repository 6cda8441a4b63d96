"""Build, check and query a warehouse of taxi trips and weather."""

import argparse
import csv
import logging
import sys
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.demand import compute_revenue_by_month_and_payment
from kerbside.analytics.reconciliation import summarize_daily_restatements
from kerbside.errors import KerbsideError
from kerbside.functions.sql import literals
from kerbside.layers.weather import observations
from kerbside.plans import (
    bronze,
    deliveries,
    full_run,
    gold,
    monthly,
    quality,
    restatement,
    weather_extract,
)
from kerbside.plans.run import Run
from kerbside.quality import gate, history
from kerbside.quality.suites import SUITES
from kerbside.queries.index import all_queries
from kerbside.session import local_session, open_session
from kerbside.settings import Settings
from kerbside.sources import landing
from kerbside.sources.inputs import Inputs
from kerbside.sources.warehouse import TABLES, Warehouse
from kerbside.streaming.demand import enrich_with_weather, track_zone_demand
from kerbside.streaming.quality import grade_files, track_alerts
from kerbside.streaming.trips import ingest_trip_files, upsert_silver_trips

_STREAM_SOURCES = {
    "bronze-trips": "trip_landing",
    "silver-trips": "taxi_trips",
    "zone-demand": "taxi_trips",
    "weather-enrichment": "taxi_trips",
    "file-quality": "taxi_trips",
    "alerts": "dq_results",
}


@dataclass
class Job:
    """The parsed command line, and the objects that it describes."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The session that is already open, or else a new one."""
        if active := SparkSession.getActiveSession():
            return active
        return (
            local_session(self.options.cores) if self.options.cores else open_session()
        )

    @cached_property
    def inputs(self) -> Inputs:
        """The sources under ``--input``."""
        return Inputs(self.spark, self.options.input)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The tables under ``--warehouse``."""
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def run(self) -> Run:
        """The run's id, gate mode and settings."""
        settings = {
            field.name: getattr(self.options, field.name) for field in fields(Settings)
        }
        return Run(
            self.options.run_id,
            gate_mode=self.options.gate,
            settings=Settings(**settings),
        )

    def delivery(
        self, source: str, read: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        """What a load takes in: the folder ``--files`` if given, else a source of ``--input``."""
        if self.options.files:
            return read(self.spark, self.options.files)
        self.inputs.verify(source)
        return self.inputs.read(source)

    def report(self, rows: DataFrame, part: str = "") -> None:
        """Write ``rows`` as Parquet under ``--save``, or else print all of them, tab-separated."""
        if self.options.save:
            rows.write.parquet(f"{self.options.save}/{part}")
            return
        printer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        printer.writerow(rows.columns)
        printer.writerows(rows.toLocalIterator())


def run(job: Job) -> None:
    """Build and check every layer, then the marts. Give the same --run-id to resume."""
    full_run.run_all_layers(
        job.spark, job.options.input, job.options.warehouse, job.run
    )
    marts(job)
    job.report(full_run.row_counts(job.warehouse))


def run_months(job: Job) -> None:
    """Take each month's delivered files, or those of --month, through all layers and gates."""
    options = job.options
    folders = deliveries.Deliveries(options.trips, options.weather, options.zones)
    labels = job.spark.read.parquet(options.labels)
    job.report(
        deliveries.run_months(
            folders, labels, options.warehouse, job.run, options.month
        )
    )


def restate(job: Job) -> None:
    """Replace trip files by their corrections in all layers, and report how each day changes."""
    before = job.warehouse["fact_trips"].read()
    files = job.delivery("trip_landing", landing.read_trip_files)
    restatement.restate(job.warehouse, files, job.inputs.labels, job.run)
    job.report(
        summarize_daily_restatements(
            before, job.warehouse["fact_trips"].read()
        ).orderBy("pickup_date")
    )


def load_month(job: Job) -> None:
    """Take one file month of trips through bronze, silver and the facts; extend the calendar."""
    inputs = job.inputs
    warehouse = job.warehouse
    month = job.options.month
    inputs.verify("taxi_trips", "trip_landing", "code_labels")
    monthly.load_month(
        warehouse, month, inputs.trips, inputs.labels, job.run, inputs.landing
    )
    trips = warehouse["bronze_trips"].read([month])
    gold.upsert_dim_date(warehouse, trips, warehouse["silver_weather"].read(), job.run)


def load_trips(job: Job) -> None:
    """Check landed trip files and load them into bronze."""
    files = job.delivery("trip_landing", landing.read_trip_files)
    bronze.check_sources(job.warehouse, files, mode=job.run.gate_mode)
    load = bronze.reload_trip_files if job.options.replace else bronze.load_trip_files
    load(job.warehouse, files, job.options.month)


def load_zones(job: Job) -> None:
    """Load deliveries of the zone lookup into bronze."""
    bronze.load_zones(
        job.warehouse, job.delivery("taxi_zones", landing.read_zone_files)
    )


def load_weather(job: Job) -> None:
    """Load weather CSV files into bronze, and list those that are rejected."""
    deliveries = job.delivery("weather_files", landing.read_weather_files)
    job.report(bronze.load_weather_files(job.warehouse, deliveries))
    if job.options.station:
        grid = job.warehouse["bronze_grid_weather"].read()
        at_station = (
            f"array(latitude, longitude) = array({literals(job.options.station)})"
        )
        bronze.adopt_station_weather(job.warehouse, grid.filter(at_station))


def extract_weather(job: Job) -> None:
    """Land the weather service's answers as frozen monthly CSV files."""
    job.inputs.verify("weather_responses")
    responses = job.inputs.read("weather_responses")
    weather_extract.extract_months(job.warehouse, responses, job.options.csv_folder)


def check(job: Job) -> None:
    """Run, record and gate all checks of one stored layer, and list those that did not pass."""
    tables = quality.get_warehouse_tables(
        job.warehouse, job.inputs.read, job.run.settings
    )
    results = quality.check_layer(
        job.warehouse, SUITES[job.options.layer], tables, job.run
    )
    job.report(
        results.filter("status != 'PASS'").orderBy("status", "table_name", "check_name")
    )


def decide(job: Job) -> None:
    """Put the run --run-id of the input's quality history to the gate."""
    results = history.with_blocking_flag(job.inputs.results, job.inputs.rules)
    print(
        gate.evaluate_gate(
            results, job.run.run_id, job.options.layer, job.run.gate_mode
        )
    )


def status(job: Job) -> None:
    """Show each layer's latest quality run and its findings, worst first."""
    results = job.warehouse["dq_results"].read()
    rules = job.warehouse["dq_rules"].read()
    job.report(
        history.build_layer_overview(results, rules).orderBy("layer_order"), "layers"
    )
    job.report(
        history.get_latest_findings(results, rules).orderBy("priority").drop("run_id"),
        "findings",
    )


def references(job: Job) -> None:
    """Report whether every foreign key of the stored facts finds its dimension row."""
    job.report(quality.build_referential_report(job.warehouse).orderBy("check_name"))


def facts(job: Job) -> None:
    """Carry silver's changes, such as a stream's, on to the facts; --all compares every fact."""
    refresh = gold.refresh_facts if job.options.all else gold.catch_up_facts
    refresh(job.warehouse, job.inputs.labels, job.run)


def marts(job: Job) -> None:
    """Rebuild the four daily marts from the star schema."""
    gold.refresh_marts(job.warehouse, job.inputs.labels, job.run)


def revenue(job: Job) -> None:
    """Report revenue by month and payment method for a range of pickup dates."""
    facts = job.warehouse["fact_trips"].read()
    report = compute_revenue_by_month_and_payment(
        facts, job.options.first_date, job.options.last_date
    )
    job.report(report.orderBy("pickup_month", "payment_label"))


def compact(job: Job) -> None:
    """Gather a table's small files, and list the paths that it no longer uses."""
    table = job.warehouse[job.options.table]
    table.compact()
    print("\n".join(table.superseded_paths()))


def stream(job: Job) -> None:
    """Run a stream until it has caught up or, with --every, until it is stopped."""
    rows = job.inputs.stream(_STREAM_SOURCES[job.options.name])
    warehouse = job.warehouse
    every = job.options.every
    settings = job.run.settings
    match job.options.name:
        case "bronze-trips":
            running = ingest_trip_files(
                rows, warehouse["bronze_trips"].read(), warehouse, every
            )
        case "silver-trips":
            running = upsert_silver_trips(rows, warehouse, every, settings)
        case "zone-demand":
            running = track_zone_demand(rows, warehouse, every, settings)
        case "weather-enrichment":
            weather = observations(job.inputs.weather, settings)
            running = enrich_with_weather(rows, weather, warehouse, every, settings)
        case "file-quality":
            running = grade_files(rows, warehouse, every)
        case "alerts":
            running = track_alerts(rows, warehouse, every)
    running.awaitTermination()


def query(job: Job) -> None:
    """Run a ready-made query, which always uses the default settings."""
    job.report(all_queries()[job.options.name](job.spark, job.options.input))


def list_queries(_: Job) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name}: {function.__doc__}")


_REPORTING_COMMANDS = (
    run,
    run_months,
    restate,
    load_weather,
    check,
    status,
    references,
    revenue,
    query,
)
_COMMANDS_WITHOUT_SETTINGS = (
    load_zones,
    load_weather,
    extract_weather,
    status,
    references,
    revenue,
    compact,
    query,
    list_queries,
)


def _build_run_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("run and settings")
    group.add_argument("--run-id", default=str(uuid.uuid4()), help="default: a new id")
    group.add_argument(
        "--gate", type=gate.GateMode, choices=gate.GateMode, default="report"
    )
    for field in fields(Settings):
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=date.fromisoformat if field.type is date else field.type,
            default=field.default,
            help="default: %(default)s",
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    run_options = _build_run_options_parser()
    folders = {
        "--input": "folder of the sources",
        "--warehouse": "folder of the stored tables",
    }

    def add(action: Callable[[Job], None], *needs: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        parents = [] if action in _COMMANDS_WITHOUT_SETTINGS else [run_options]
        command = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        command.set_defaults(action=action)
        command.add_argument(
            "--cores", type=int, help="run on this machine, with so many cores"
        )
        if action in _REPORTING_COMMANDS:
            command.add_argument(
                "--save", metavar="FOLDER", help="write the report as Parquet"
            )
        for option in needs:
            command.add_argument(option, required=True, help=folders[option])
        return command

    def add_load(action: Callable[[Job], None]) -> argparse.ArgumentParser:
        command = add(action, "--warehouse")
        origin = command.add_mutually_exclusive_group(required=True)
        origin.add_argument("--input", help=folders["--input"])
        origin.add_argument(
            "--files", help="folder of the files as they were delivered"
        )
        return command

    add(run, *folders)
    command = add(run_months, "--warehouse")
    for feed, kind in (("trips", "Parquet"), ("weather", "CSV"), ("zones", "CSV")):
        command.add_argument(
            f"--{feed}", required=True, help=f"folder of the {kind} files"
        )
    command.add_argument(
        "--labels", required=True, help="the Parquet table of code labels"
    )
    command.add_argument("--month", help="yyyy-MM, or 'none'; default: all, in order")
    add(restate, *folders).add_argument(
        "--files", help="default: trip_landing of --input"
    )
    add(load_month, *folders).add_argument("month", help="yyyy-MM, or 'none'")
    command = add_load(load_trips)
    command.add_argument("--month", help="only the files of this yyyy-MM")
    command.add_argument(
        "--replace", action="store_true", help="reload names already loaded"
    )
    add_load(load_zones)
    add_load(load_weather).add_argument(
        "--station",
        nargs=2,
        metavar=("LAT", "LON"),
        help="the grid point that serves the city",
    )
    add(extract_weather, *folders).add_argument("csv_folder")
    add(check, *folders).add_argument("layer", choices=SUITES)
    add(decide, "--input").add_argument("layer")
    add(status, "--warehouse")
    add(references, "--warehouse")
    add(facts, *folders).add_argument(
        "--all", action="store_true", help="say, after new labels"
    )
    add(marts, *folders)
    command = add(revenue, "--warehouse")
    command.add_argument("--first-date", type=date.fromisoformat)
    command.add_argument("--last-date", type=date.fromisoformat)
    add(compact, "--warehouse").add_argument("table", choices=TABLES, metavar="table")
    command = add(stream, *folders)
    command.add_argument("name", choices=_STREAM_SOURCES)
    command.add_argument("--every", help="trigger interval, such as '1 minute'")
    add(query, "--input").add_argument("name", choices=all_queries(), metavar="name")
    add(list_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. A closed gate or a refused source gives exit status 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    try:
        options.action(Job(options))
    except KerbsideError as error:
        print(f"kerbside: {error}", file=sys.stderr)
        return 1
    return 0
