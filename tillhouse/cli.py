"""Command-line interface. Each command runs as one Spark application that a scheduler can launch."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse import policy
from tillhouse.jobs import all_jobs
from tillhouse.plans.corrections import apply_corrections
from tillhouse.plans.daily import run_daily, table_counts
from tillhouse.plans.erasure import erase_deleted_customers
from tillhouse.plans.export import get_configured_database, export_warehouse
from tillhouse.plans.initial import run_initial_load
from tillhouse.plans.intake import admit_to_bronze
from tillhouse.plans.landing import land_extracts
from tillhouse.plans.silver import run_silver
from tillhouse.runtime.session import build_session
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.feeds import FEEDS, ORDER_DETAILS, ORDERS
from tillhouse.sources.landed import scan_landing_zone
from tillhouse.sources.shop import Shop
from tillhouse.warehouse import mart
from tillhouse.warehouse.namespace import Warehouse

Options = argparse.Namespace
_PREVIEW_ROWS = 50

_ARGUMENTS = {
    "--root": {
        "required": True,
        "help": "the folder that holds Bronze, Silver and Warehouse",
    },
    "--data": {"required": True, "help": "the folder of the shop's Parquet extracts"},
    "--inbox": {
        "required": True,
        "help": "the folder whose Bronze folder holds unchecked files",
    },
    "--process-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day to run",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "the last day, to run a range of days",
    },
    "--load-date": {"default": policy.LAUNCH_DATE, "type": date.fromisoformat},
    "--feed": {"choices": [feed.name for feed in FEEDS], "help": "run only this feed"},
    "--check-lengths": {
        "action": "store_true",
        "help": "quarantine rows with over-long text",
    },
    "--jdbc-url": {"required": True, "help": "the PostgreSQL or Derby database"},
    "--output": {
        "help": "a new folder for the result as Parquet; without it, show a preview"
    },
    "name": {"help": "the job, as the command 'jobs' lists them"},
    "statement": {
        "help": "a query over the warehouse's tables, such as sales.sales_mart"
    },
}


def land(spark: SparkSession, options: Options) -> None:
    """Land the extracts of all feeds as dated CSV batches."""
    land_extracts(Shop(spark, options.data), options.root)


def admit(spark: SparkSession, options: Options) -> None:
    """Validate new external CSV files and ingest valid records into Bronze for an open date."""
    _write_or_show(
        admit_to_bronze(
            scan_landing_zone(spark, options.inbox), options.root
        ).outcomes()
    )


def silver(spark: SparkSession, options: Options) -> None:
    """Load a date or date range from Bronze to Silver."""
    feeds = [feed for feed in FEEDS if options.feed in (None, feed.name)]
    for feed, loaded_dates in run_silver(
        spark, options.root, *_get_process_dates(options), feeds=feeds
    ).items():
        print(f"{feed.name}: {_format_load_status(loaded_dates)}")


def daily(spark: SparkSession, options: Options) -> None:
    """Run or resume the full daily pipeline for a date or date range."""
    loaded_dates = run_daily(
        spark,
        options.root,
        *_get_process_dates(options),
        check_lengths=options.check_lengths,
    )
    print(f"warehouse: {_format_load_status(loaded_dates)}")


def counts(spark: SparkSession, options: Options) -> None:
    """Count the rows of every Silver and warehouse table."""
    _write_or_show(table_counts(spark, options.root))


def initial_load(spark: SparkSession, options: Options) -> None:
    """Initialize a warehouse from the full history in the extracts."""
    shop = Shop(spark, options.data)
    _write_or_show(
        run_initial_load(shop, options.root, options.load_date, options.check_lengths)
    )


def rebuild_mart(spark: SparkSession, options: Options) -> None:
    """Rebuild the stored sales mart from the dimension and fact tables."""
    warehouse = Warehouse(spark, options.root)
    mart.rebuild_mart(warehouse.mart, warehouse.star())
    warehouse.refresh_schema()


def compact(spark: SparkSession, options: Options) -> None:
    """Compact every table's small files and list the superseded directories that can be deleted."""
    print(*Warehouse(spark, options.root).compact(), sep="\n")


def correct(spark: SparkSession, options: Options) -> None:
    """Apply order and order line corrections for all loaded dates and restate the mart."""
    warehouse = Warehouse(spark, options.root)
    bronze = Bronze(spark, options.root)
    raw_feeds = [
        bronze.read_days(feed, warehouse.mart.days())
        for feed in (ORDERS, ORDER_DETAILS)
    ]
    _write_or_show(apply_corrections(warehouse, *raw_feeds), options.output)


def erase(spark: SparkSession, options: Options) -> None:
    """Erase deleted customers' PII and list the directories that must then be deleted."""
    print(*erase_deleted_customers(spark, options.root), sep="\n")


def publish(spark: SparkSession, options: Options) -> None:
    """Register the warehouse tables in the catalog under the sales schema."""
    Warehouse(spark, options.root).publish_schema()


def export(spark: SparkSession, options: Options) -> None:
    """Export the dimensions, facts and mart over JDBC, replacing the existing copy."""
    database = get_configured_database(spark, options.jdbc_url)
    _write_or_show(export_warehouse(Warehouse(spark, options.root), database))


def sql(spark: SparkSession, options: Options) -> None:
    """Query the warehouse with Spark SQL."""
    warehouse = Warehouse(spark, options.root)
    warehouse.publish_schema()
    spark = spark.newSession()
    spark.catalog.setCurrentDatabase(warehouse.namespace)
    _write_or_show(spark.sql(options.statement), options.output)


def run(spark: SparkSession, options: Options) -> None:
    """Run a named job on the extracts."""
    _write_or_show(all_jobs()[options.name](spark, options.data), options.output)


_COMMANDS = {
    land: ("--data", "--root"),
    admit: ("--inbox", "--root"),
    silver: ("--root", "--process-date", "--through", "--feed"),
    daily: ("--root", "--process-date", "--through", "--check-lengths"),
    initial_load: ("--data", "--root", "--load-date", "--check-lengths"),
    counts: ("--root",),
    rebuild_mart: ("--root",),
    compact: ("--root",),
    correct: ("--root", "--output"),
    erase: ("--root",),
    publish: ("--root",),
    export: ("--root", "--jdbc-url"),
    sql: ("statement", "--root", "--output"),
    run: ("name", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is run and options.name not in all_jobs():
        parser.error(f"there is no job {options.name!r}; the command 'jobs' lists them")
    if options.command:
        options.command(build_session(), options)
    else:
        for name, job in all_jobs().items():
            print(f"{name:35}{_get_docstring_summary(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.").set_defaults(
        command=None
    )
    for command, argument_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=_get_docstring_summary(command)
        )
        subparser.set_defaults(command=command)
        for name in argument_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_process_dates(options: Options) -> list[date]:
    start_date = options.process_date
    end_date = options.through or options.process_date
    if end_date < start_date:
        raise ValueError(
            f"The range of days ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _format_load_status(loaded_dates: Sequence[date]) -> str:
    return (
        f"wrote {', '.join(map(str, loaded_dates))}"
        if loaded_dates
        else "skipped, nothing new"
    )


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_PREVIEW_ROWS, truncate=40)
