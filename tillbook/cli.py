"""The command line. Exits with 0 on success, 1 if a day was not delivered, 2 on bad arguments."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook import parameters
from tillbook.catalog import discover_jobs
from tillbook.functions import clock, outcomes
from tillbook.operators.settings import Overrides
from tillbook.parameters import Period
from tillbook.plans.export.exporter import Exporter
from tillbook.schemas import RUNS_SCHEMA
from tillbook.session import build_session
from tillbook.sinks import receivers
from tillbook.sinks.delivery import Courier, Delivery
from tillbook.sinks.outbox import Outbox
from tillbook.sources.config_files import (
    CONNECTION_DETAILS,
    UPLOAD_SETTINGS,
    read_config_files,
)
from tillbook.sources.database import TillDatabase
from tillbook.sources.fleet_databases import FleetDatabases
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.streams import read_folder_stream
from tillbook.sources.tables import SchemaMismatch, Tables
from tillbook.storage.table import create_empty_df, publish
from tillbook.streaming.exports import RemoteCommands

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        return arguments.run(arguments)
    except SchemaMismatch as error:
        print(f"the source is broken: {error}", file=sys.stderr)
        return 1
    except ValueError as error:
        parser.error(str(error))


def _deliver(arguments: argparse.Namespace) -> int:
    spark = build_session()
    uploader = _build_delivery_client(spark, arguments)
    outbox = Outbox.at(spark, arguments.output, uploader)
    exporter = Exporter(
        _load_tables(spark, arguments), outbox, uploader, _build_overrides(arguments)
    )
    delivery = arguments.start(exporter, arguments)
    if "days" in arguments:
        reports = publish(delivery.reports(), f"{outbox.folder}/reports")
        results = reports.select("succeeded", "device_id", "report")
    else:
        results = delivery.attempts.select(
            outcomes.is_ok(), "device_id", outcomes.result_text()
        )
    for _, device_id, text in results.orderBy(1, 2).take(MAX_DISPLAY_ROWS):
        print(f"[{device_id}] {text}")
    _print_remaining_row_count(results)
    n_failed = delivery.n_failed()
    print(
        f"{n_failed} till days failed; all attempts are logged in {outbox.run_log_folder}"
    )
    return 1 if n_failed else 0


def _serve(arguments: argparse.Namespace) -> int:
    spark = build_session()
    tables = _load_tables(spark, arguments)
    uploader = _build_delivery_client(spark, arguments)
    job = RemoteCommands(
        tables, uploader, arguments.output, _build_overrides(arguments)
    )
    trigger = (
        {"availableNow": True}
        if arguments.once
        else {"processingTime": arguments.every}
    )
    job.start(
        read_folder_stream(spark, "requests", arguments.requests), **trigger
    ).awaitTermination()
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    job = discover_jobs()[arguments.job]
    options = dict(_parse_job_option(job, setting) for setting in arguments.set)
    if "output" in inspect.signature(job).parameters:
        options["output"] = f"{arguments.output}/{arguments.job}"
    spark = build_session()
    start_time = datetime.now()
    result = job(spark, arguments.source, **options)
    result = publish(result, f"{arguments.output}/{arguments.job}/result")
    result.limit(MAX_DISPLAY_ROWS).show(MAX_DISPLAY_ROWS)
    _print_remaining_row_count(result)
    print(f"The whole result is in {arguments.output}/{arguments.job}/result")
    if not (uploader_param := inspect.signature(job).parameters.get("courier")):
        return 0
    runs = Outbox.at(spark, options["output"], uploader_param.default).runs()
    n_failed = Delivery(
        runs.filter(runs.ts >= clock.timestamp_literal(start_time))
    ).n_failed()
    print(f"{n_failed} till days failed")
    return 1 if n_failed else 0


def _print_remaining_row_count(df: DataFrame) -> None:
    if (n_remaining := df.count() - MAX_DISPLAY_ROWS) > 0:
        print(f"... and {n_remaining} more rows")


def _list_jobs(_arguments: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _parse_job_option(job: Callable, setting: str) -> tuple[str, object]:
    """Parse ``name=value`` into a job argument, converted to the type of its default."""
    name, _, raw_value = setting.partition("=")
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or not isinstance(
        parameter.default, str | int | tuple | Period
    ):
        raise ValueError(f"{job.__name__} has no setting {name!r}")
    if isinstance(parameter.default, Period):
        first, _, last = raw_value.partition("..")
        return name, Period.of(first, last or None)
    if isinstance(parameter.default, tuple):
        return name, raw_value.split(",")
    return name, int(raw_value) if parameter.annotation is int else raw_value


def _load_tables(spark: SparkSession, arguments: argparse.Namespace) -> Tables:
    archive = None
    if arguments.snapshot:
        archive = Snapshot(spark, arguments.snapshot)
    elif arguments.database:
        archive = TillDatabase(
            spark, **json.loads(arguments.database.read_text("utf-8"))
        )
    elif arguments.own_databases:
        if not arguments.configs:
            raise ValueError("--own-databases needs --configs")
        archive = FleetDatabases(
            read_config_files(spark, arguments.configs, CONNECTION_DETAILS)
        )
    tables = Tables(spark, arguments.source, archive=archive)
    if arguments.configs:
        tables = tables.using(devices=read_config_files(spark, arguments.configs))
    return (
        tables
        if arguments.source
        else tables.using(runs=create_empty_df(spark, RUNS_SCHEMA))
    )


def _build_delivery_client(
    spark: SparkSession, arguments: argparse.Namespace
) -> Courier:
    receiver = (
        receivers.DryRunReceiver() if arguments.dry_run else receivers.http_receiver
    )
    return Courier(
        receiver,
        form_field=arguments.form_field,
        timeout_seconds=arguments.timeout,
        connections=arguments.connections,
        per_till=arguments.configs
        and read_config_files(spark, arguments.configs, UPLOAD_SETTINGS),
    )


def _build_overrides(arguments: argparse.Namespace) -> Overrides:
    return Overrides(arguments.vat_rate, arguments.date_column, arguments.api_url)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    delivery_parser = _build_delivery_parser()
    today = date.today()

    def add_delivery_command(
        name: str, help_text: str, start: Callable
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=help_text, parents=[delivery_parser])
        command.set_defaults(run=_deliver, start=start)
        return command

    export = add_delivery_command(
        "export", "send one given day", lambda job, args: job.export_day(args.day)
    )
    export.add_argument("day", type=parameters.as_day)
    for command in (
        add_delivery_command(
            "sync", "send the running day", lambda job, args: job.sync(args.at)
        ),
        add_delivery_command(
            "due",
            "the daily run of the tills that are due",
            lambda job, args: job.due(args.at),
        ),
    ):
        command.add_argument("--at", type=parameters.as_moment, default=datetime.now())
    scheduled = add_delivery_command(
        "scheduled", "the daily run", lambda job, args: job.scheduled(args.run_date)
    )
    scheduled.add_argument("--run-date", type=parameters.as_day, default=today)
    for command in (
        add_delivery_command(
            "reconcile",
            "resend recent days",
            lambda job, args: job.backfill(args.as_of, args.days),
        ),
        add_delivery_command(
            "resume",
            "send undelivered days",
            lambda job, args: job.resume(args.as_of, args.days),
        ),
    ):
        command.add_argument(
            "days", type=int, nargs="?", default=parameters.DEFAULT_BACKFILL_DAYS
        )
        command.add_argument("--as-of", type=parameters.as_day, default=today)

    serve = commands.add_parser(
        "serve", help="answer remote commands", parents=[delivery_parser]
    )
    serve.add_argument(
        "requests", help="folder in which Parquet files of requests land"
    )
    serve.add_argument(
        "--every", default="30 seconds", help="how often to look for requests"
    )
    serve.add_argument(
        "--once", action="store_true", help="stop when no request is left"
    )
    serve.set_defaults(run=_serve)

    run = commands.add_parser("run", help="run any job by name; nothing is really sent")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "--source", required=True, help="folder of the pos_*.parquet tables"
    )
    run.add_argument(
        "--output", required=True, help="folder for all that the job writes"
    )
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.set_defaults(run=_run_job)

    commands.add_parser("jobs", help="list the jobs").set_defaults(run=_list_jobs)
    return parser


def _build_delivery_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--source", help="folder of the pos_*.parquet tables")
    parser.add_argument(
        "--configs", help="read the tills' settings from these INI files"
    )
    parser.add_argument(
        "--output", required=True, help="folder for day files and the run log"
    )
    sales_source = parser.add_mutually_exclusive_group()
    sales_source.add_argument(
        "--snapshot", help="read sales from the snapshot in this folder"
    )
    sales_source.add_argument(
        "--database", type=Path, help="read sales over JDBC, as this JSON file says"
    )
    sales_source.add_argument(
        "--own-databases",
        action="store_true",
        help="read each till's MySQL, as --configs says",
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="write files but post nothing"
    )
    parser.add_argument("--vat-rate", type=parameters.as_rate, help="for all tills")
    parser.add_argument(
        "--date-column", choices=parameters.DATE_COLUMNS, help="for all tills"
    )
    parser.add_argument("--api-url", help="for all tills")
    parser.add_argument("--form-field", default=receivers.FORM_FIELD)
    parser.add_argument("--timeout", type=float, default=receivers.TIMEOUT_SECONDS)
    parser.add_argument(
        "--connections", type=int, help="most uploads under way at once"
    )
    return parser
