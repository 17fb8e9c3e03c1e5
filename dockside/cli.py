"""Command-line interface to list jobs, run a job, inspect an output directory or poll live feeds."""

import argparse
import inspect
import os
import urllib.parse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockside.functions.rules import CACHE_TTL_SECONDS
from dockside.plans.catalog import JOBS
from dockside.session import build_session
from dockside.sources.broker import FolderBroker, KafkaBroker
from dockside.sources.http import HttpTransport
from dockside.sources.store import Store
from dockside.sources.tables import read_table
from dockside.streaming.poller import LiveFetcher, Poller

API_KEY_ENV_VAR = "DOCKSIDE_WEATHER_KEY"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dockside", description="Bike-share and weather jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job and show its first rows"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--input", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--output", help="folder to write to; a rerun continues from what is there"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="number of rows to show"
    )
    run_parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="publish to Kafka instead of the output folder",
    )
    run_parser.add_argument(
        "--cutoff", type=int, help="epoch second before which a model learns"
    )
    run_parser.add_argument("--zone", help="time zone of an hourly report")
    run_parser.add_argument(
        "--live",
        action="store_true",
        help="fetch over the network instead of replaying the log",
    )
    _add_fetch_options(run_parser, needs_provider=False)
    run_parser.set_defaults(command=_run_job)

    tables_parser = subparsers.add_parser(
        "tables", help="list the folders that hold the tables of an output folder"
    )
    tables_parser.add_argument(
        "--output", required=True, help="a folder that jobs have written to"
    )
    tables_parser.add_argument(
        "--retired",
        action="store_true",
        help="list the folders that are no longer needed instead",
    )
    tables_parser.add_argument(
        "--compact", metavar="TABLE", help="first rewrite this table into few files"
    )
    tables_parser.set_defaults(command=_list_tables)

    poll_parser = subparsers.add_parser(
        "poll", help="poll all systems' live feeds until stopped"
    )
    poll_parser.add_argument(
        "--input", required=True, help="folder that holds bike_systems"
    )
    poll_parser.add_argument(
        "--output", required=True, help="folder for the fetched documents"
    )
    _add_fetch_options(poll_parser, needs_provider=True)
    poll_parser.add_argument(
        "--every", type=int, default=CACHE_TTL_SECONDS, help="seconds between polls"
    )
    poll_parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="publish to Kafka instead of the output folder",
    )
    poll_parser.set_defaults(command=_run_poller)
    return parser


def _add_fetch_options(command: argparse.ArgumentParser, needs_provider: bool) -> None:
    command.add_argument(
        "--weather-url",
        required=needs_provider,
        help="the weather provider's address, without query",
    )
    command.add_argument(
        "--key-parameter",
        default="key",
        help=f"query parameter that carries ${API_KEY_ENV_VAR}",
    )
    command.add_argument("--connections", type=int, help="requests in flight at a time")
    command.add_argument(
        "--points",
        help="where to fetch the weather: a Parquet table, or <output folder>/<table>",
    )


def _build_transport(arguments: argparse.Namespace) -> HttpTransport:
    if not arguments.weather_url or API_KEY_ENV_VAR not in os.environ:
        return HttpTransport()
    provider_host = urllib.parse.urlsplit(arguments.weather_url).hostname
    return HttpTransport(
        {provider_host: {arguments.key_parameter: os.environ[API_KEY_ENV_VAR]}}
    )


def _read_points(spark: SparkSession, path: str) -> DataFrame:
    parent_dir, _, table = path.rstrip("/").rpartition("/")
    store = Store(spark, parent_dir or ".")
    return store.read(table) if table in store else spark.read.parquet(path)


def _list_jobs(arguments: argparse.Namespace) -> None:
    print(
        "".join(
            f"{name:<36}{inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in JOBS.items()
        ),
        end="",
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    cli_options = {
        "broker": arguments.kafka and KafkaBroker(arguments.kafka),
        "cutoff": arguments.cutoff,
        "zone": arguments.zone,
        "transport": _build_transport(arguments) if arguments.live else None,
        "connections": arguments.connections,
        "weather_url": arguments.weather_url,
        "points": arguments.points,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := options.keys() - job_params.keys():
        raise SystemExit(f"{arguments.job} takes no {' or '.join(sorted(unsupported))}")

    spark = build_session(f"dockside {arguments.job}")
    if arguments.points:
        options["points"] = _read_points(spark, arguments.points)
    if "output_dir" in job_params:
        result_df = job(spark, arguments.input, output_dir=arguments.output, **options)
    else:
        result_df = job(spark, arguments.input, **options)
        if arguments.output:
            result_df = Store(spark, arguments.output).save(arguments.job, result_df)
    result_df.show(arguments.rows, truncate=60)


def _list_tables(arguments: argparse.Namespace) -> None:
    store = Store(build_session("dockside tables"), arguments.output)
    if arguments.compact:
        store.compact(arguments.compact)
    for table in store.tables:
        for folder in (
            store.retired(table) if arguments.retired else store.folders(table)
        ):
            print(f"{table}\t{folder}")
    for folder in store.retired_exports() if arguments.retired else []:
        print(f"export\t{folder}")


def _run_poller(arguments: argparse.Namespace) -> None:
    spark = build_session("dockside poll")
    poller = Poller(
        systems=read_table(spark, arguments.input, "bike_systems"),
        fetcher=LiveFetcher(
            _build_transport(arguments),
            arguments.connections or LiveFetcher.connections,
        ),
        broker=(
            KafkaBroker(arguments.kafka)
            if arguments.kafka
            else FolderBroker(f"{arguments.output}/topics")
        ),
        output_dir=arguments.output,
        weather_endpoint=arguments.weather_url,
        weather_points=arguments.points and _read_points(spark, arguments.points),
    )
    poller.start(f"{arguments.every} seconds").awaitTermination()
