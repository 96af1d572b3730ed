"""Command-line interface for running jobs from a scheduler or a shell."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from barmill.operators.extract import LOOK_BACK_YEARS
from barmill.plans.export import export_series
from barmill.plans.extract import run_extract
from barmill.plans.load import run_load
from barmill.plans.migrate import run_migration
from barmill.plans.publish import publish_marts
from barmill.plans.reporting import log
from barmill.plans.transform import run_transform, strict_refresh
from barmill.plans.weekday import Retry, WeekdayRun
from barmill.queries.catalog import QUERIES
from barmill.session import build_session
from barmill.sources.database import SETTINGS_PREFIX, Database
from barmill.sources.landing import MAX_FILE_BYTES
from barmill.sources.vendor import download_quotes
from barmill.sources.warehouse import Warehouse, open_load_log
from barmill.streaming.warehouse import ingest_landing

Arguments = argparse.Namespace

_OPTIONS = {
    "--quotes": {"help": "Parquet table of vendor quotes"},
    "--vendor": {
        "type": resolve_name,
        "help": "instead of --quotes: module:function that downloads a ticker's bars",
    },
    "--watchlist": {
        "required": True,
        "help": "Parquet table or .csv file of ticker and company",
    },
    "--landing": {"required": True, "help": "folder of landing files"},
    "--warehouse": {"required": True, "help": "root folder of the raw and mart tables"},
    "--data-dir": {"required": True, "help": "folder of input tables"},
    "--to": {"required": True, "help": "folder to publish the files in"},
    "--table": {
        "default": "raw.stock_prices_raw",
        "help": "the raw table's name in the database",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO date or time of the run; default: now, in UTC",
    },
    "--look-back-years": {
        "type": int,
        "default": LOOK_BACK_YEARS,
        "help": "years of bars to extract",
    },
    "--commits": {
        "type": int,
        "default": 1,
        "help": "number of commits to spread the load over",
    },
    "--preview-symbol": {
        "help": "symbol of the spot checks and previews; default: the first"
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a mart that would hold a failed calculation",
    },
    "--retry-pause": {
        "type": float,
        "default": Retry.pause_seconds,
        "help": "seconds before a stage's one retry",
    },
    "--files-per-batch": {
        "type": int,
        "help": "about how many files to load in one commit",
    },
    "--max-file-bytes": {
        "type": int,
        "default": MAX_FILE_BYTES,
        "help": "read a larger landing file in sections",
    },
    "--output": {
        "help": "write the whole result here as Parquet instead of showing its first rows"
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting; may be repeated",
    },
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of those that 'list' shows",
    },
    "statement": {"help": "Spark SQL over the tables in the schemas raw and mart"},
}


def extract(spark: SparkSession, args: Arguments) -> None:
    """Extract the bars of every watchlist ticker to CSV landing files."""
    run_extract(
        *_read_vendor_tables(spark, args),
        args.landing,
        args.run_time.date(),
        args.look_back_years,
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Append new bars from all landing files to the raw table."""
    options = {
        "sample_symbol": args.preview_symbol,
        "max_file_bytes": args.max_file_bytes,
    }
    run_load(
        args.landing,
        Warehouse(spark, args.warehouse).raw,
        args.run_time,
        args.commits,
        **options,
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load only the landing files that arrived since the last ingest."""
    raw_table = Warehouse(spark, args.warehouse).raw
    ingest_landing(
        args.landing,
        raw_table,
        args.run_time,
        args.files_per_batch,
        args.max_file_bytes,
    )


def transform(spark: SparkSession, args: Arguments) -> int:
    """Rebuild and validate both marts. Exit with status 1 if a strict refresh is rejected."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.strict:
        report = strict_refresh(warehouse.raw, warehouse.marts, args.run_time)
        if not report.monthly_replaced:
            report.blockers.show(truncate=False)
            return 1
    run_transform(warehouse.raw, warehouse.marts, args.run_time, args.preview_symbol)
    return 0


def run(spark: SparkSession, args: Arguments) -> None:
    """Extract, load and transform, retrying a failed stage once."""
    WeekdayRun(
        Warehouse(spark, args.warehouse),
        args.landing,
        args.run_time,
        look_back_years=args.look_back_years,
        load_commits=args.commits,
        preview_symbol=args.preview_symbol,
        retry=Retry(pause_seconds=args.retry_pause),
    ).run(*_read_vendor_tables(spark, args))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Copy both marts to the SQL database configured in the Spark session."""
    publish_marts(
        Warehouse(spark, args.warehouse).marts, _get_configured_database(spark)
    )


def migrate(spark: SparkSession, args: Arguments) -> None:
    """Backfill an empty warehouse from the raw table of the SQL database configured in the Spark session."""
    run_migration(
        _get_configured_database(spark), args.table, Warehouse(spark, args.warehouse)
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export all series as sorted CSV files for reporting."""
    export_series(Warehouse(spark, args.warehouse).raw.read(), args.to)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact tables that have accumulated many folders, and print the superseded folders."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (
        *warehouse.tables.values(),
        warehouse.journal,
        open_load_log(warehouse.raw),
    ):
        table.compact()
        for uri in table.folder.superseded():
            print(uri)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement against the warehouse."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


_COMMANDS: dict[Callable[[SparkSession, Arguments], int | None], str] = {
    run: (
        "--quotes --vendor --watchlist --landing --warehouse --run-time --look-back-years --commits "
        "--preview-symbol --retry-pause"
    ),
    extract: "--quotes --vendor --watchlist --landing --run-time --look-back-years",
    load: "--landing --warehouse --run-time --commits --preview-symbol --max-file-bytes",
    ingest: "--landing --warehouse --run-time --files-per-batch --max-file-bytes",
    transform: "--warehouse --run-time --preview-symbol --strict",
    publish: "--warehouse",
    migrate: "--warehouse --table",
    export: "--warehouse --to",
    compact: "--warehouse",
    sql: "statement --warehouse --output",
    query: "name --data-dir --output",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:28}{query_fn.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    args.run_time = getattr(args, "run_time", None) or datetime.now(
        timezone.utc
    ).replace(tzinfo=None)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    return args.job(spark, args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barmill", description="A Spark warehouse for daily stock bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in [*options.split(), "--conf"]:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="Show the named queries.").set_defaults(job=None)
    return parser


def _get_configured_database(spark: SparkSession) -> Database:
    if not Database.is_named(spark):
        raise SystemExit(f"set {SETTINGS_PREFIX}url to the database's JDBC address")
    return Database.from_settings(spark)


def _read_vendor_tables(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    """Return the quotes and watchlist DataFrames."""
    if (args.quotes is None) == (args.vendor is None):
        raise SystemExit("give either --quotes or --vendor")
    if args.watchlist.endswith(".csv"):
        watchlist = spark.read.csv(args.watchlist, header=True, escape='"')
    else:
        watchlist = spark.read.parquet(args.watchlist)
    if args.vendor:
        return download_quotes(watchlist, args.vendor, args.look_back_years), watchlist
    return spark.read.parquet(args.quotes), watchlist


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(30, truncate=False)
