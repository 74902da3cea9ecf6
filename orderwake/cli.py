"""Command-line interface: `python -m orderwake COMMAND`, or `spark-submit orderwake/__main__.py COMMAND`."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderwake import schemas
from orderwake.operators.capture import Namespace
from orderwake.operators.order_files import get_stored_receipts
from orderwake.plans import maintenance, merging
from orderwake.plans.deployment import FLOW_REPORTS, Deployment
from orderwake.plans.ingest import Collection, ingest_folder
from orderwake.plans.loader import MODES, POLL_INTERVAL, Loader
from orderwake.plans.reports import MONEY_COLUMNS, REPORTS, run_report
from orderwake.plans.service_logs import collect_service_logs
from orderwake.plans.summaries import merge_into_summary, refresh_summary
from orderwake.queries.catalog import find_query
from orderwake.session import get_session
from orderwake.sources.exports import export_tsv, to_tsv_lines
from orderwake.sources.files import read_order_files, stream_files
from orderwake.sources.landing import LandingFolder
from orderwake.sources.topics import open_topic
from orderwake.sources.warehouse import DEFAULT_DATABASE, StatementError, Warehouse
from orderwake.streaming import monitoring, orders, sales
from orderwake.streaming.capture import (
    capture_job,
    native_capture_job,
    read_change_feed,
    read_export,
)
from orderwake.streaming.facts import deduplicated_fact_job, fact_job
from orderwake.streaming.job import BATCH_INTERVAL
from orderwake.streaming.sync import warehouse_sync_job

Options = argparse.Namespace
Handler = Callable[[SparkSession, Options], None]

LIVE_VIEWS = {
    "user_summary": sales.user_summary_job,
    "hourly_revenue": sales.hourly_revenue_job,
    "user_sessions": sales.user_sessions_job,
    "payment_deadline": orders.payment_deadline_job,
    "flow_counters": monitoring.flow_counters_job,
}

# Shared argument groups, mapping each argument name to its `add_argument` keyword arguments.
_CLOCK_ARGS = {
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "a fixed time to stamp rows with (default: now)",
    }
}
_TOPIC_ARGS = {
    "--topic": {"required": True, "help": "a folder, or kafka://host:port/name"}
}
_OUTPUT_ARGS = {
    "--output": {
        "help": "a new folder for tab-separated text (default: print the rows)"
    }
}
_WAREHOUSE_ARGS = {
    "--warehouse": {
        "required": True,
        "help": "the folder that holds the warehouse's tables",
    },
    "--database": {"default": DEFAULT_DATABASE, "help": "its name in the catalog"},
}
_TRIGGER_ARGS = {
    "--interval": {"default": BATCH_INTERVAL, "help": "the time between batches"},
    "--once": {
        "dest": "interval",
        "action": "store_const",
        "help": "stop when the input is used up",
    },
}
_FEED_ARGS = {
    "feed": {"help": "the folder that change records land in"},
    "--source-database": {"default": Namespace().database},
    "--source-collection": {"default": Namespace().collection},
}
_TABLE_FEED_ARGS = _FEED_ARGS | {
    "--format": {"choices": ("parquet", "json"), "default": "parquet"}
}
_VIEW_ARGS = (
    {"table": {"help": "the folder that the job keeps current"}}
    | _TRIGGER_ARGS
    | _OUTPUT_ARGS
)
_DUMP_ARGS = {"--dump": {"required": True, "help": "the collection as Parquet"}}
_LOG_LINES_ARGS = {"lines": {"help": "log lines as Parquet"}}
_DEPLOYMENT_ARGS = {
    "--home": {"required": True, "help": "the folder for all stages"},
    "--database": {"default": DEFAULT_DATABASE},
}

_COMMANDS: dict[Handler, dict[str, dict]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderwake").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        options.handler(get_session(), options)
    except (FileNotFoundError, ValueError, StatementError, PySparkException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderwake")
    parser.add_argument(
        "--quiet", action="store_true", help="do not log progress reports"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument, settings in arguments.items():
            subparser.add_argument(argument, **settings)
    return parser


def _register_command(arguments: dict[str, dict]) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = arguments
        return handler

    return register


@_register_command(
    {"folder": {"help": "the order files"}, "--collection": {"required": True}}
    | _CLOCK_ARGS
    | _OUTPUT_ARGS
)
def ingest(spark: SparkSession, options: Options) -> None:
    """Load a folder of order files into the collection, and show a receipt for each new order."""
    _output_tsv(
        get_stored_receipts(
            ingest_folder(
                options.folder, Collection(spark, options.collection), options.clock
            )
        ),
        options,
    )


@_register_command(
    _FEED_ARGS
    | {"--format": {"choices": ("parquet", "json", "native"), "default": "parquet"}}
    | _TOPIC_ARGS
    | {
        "--home": {
            "required": True,
            "help": "where the position, the reports and refused lines are kept",
        }
    }
    | _TRIGGER_ARGS
    | _CLOCK_ARGS
)
def capture(spark: SparkSession, options: Options) -> None:
    """Publish a collection's changes to the topic. Use --format native for the document store's export format."""
    if options.format == "native":
        job = native_capture_job
        changes = read_export(spark, options.feed)
    else:
        job = capture_job
        changes = read_change_feed(spark, options.feed, options.format)
    topic = open_topic(spark, options.topic)
    job(changes, topic, options.home, _namespace(options), options.clock).run(
        options.interval
    )


@_register_command(
    {"landing": {}, "--dedupe": {"action": "store_true", "help": "drop redeliveries"}}
    | _TOPIC_ARGS
    | _TRIGGER_ARGS
    | _CLOCK_ARGS
)
def facts(spark: SparkSession, options: Options) -> None:
    """Write the topic's insert events as fact files in a landing folder."""
    job = deduplicated_fact_job if options.dedupe else fact_job
    job(open_topic(spark, options.topic).stream(), options.landing, options.clock).run(
        options.interval
    )


@_register_command(
    {
        "landing": {},
        "--staging": {"required": True},
        "--mode": {"choices": MODES, "default": "monitor"},
        "--interval": {"default": POLL_INTERVAL},
    }
    | _WAREHOUSE_ARGS
    | _CLOCK_ARGS
)
def load(spark: SparkSession, options: Options) -> None:
    """Load landed fact files into the warehouse."""
    landing = LandingFolder(spark, options.landing)
    warehouse = _warehouse(spark, options)
    Loader(landing, options.staging, warehouse, options.clock).run(
        options.mode, options.interval
    )


@_register_command(
    {"folder": {"help": "the order files"}}
    | _DEPLOYMENT_ARGS
    | _CLOCK_ARGS
    | _OUTPUT_ARGS
)
def run_files(spark: SparkSession, options: Options) -> None:
    """Run the full pipeline on order files and show the summary."""
    files = read_order_files(spark, options.folder)
    deployment = Deployment(spark, options.home, options.database, clock=options.clock)
    _output_tsv(
        deployment.run_files(files, Collection(spark, f"{options.home}/collection")),
        options,
        MONEY_COLUMNS,
    )


@_register_command(
    {"name": {"choices": FLOW_REPORTS, "nargs": "?", "default": "files"}}
    | _DEPLOYMENT_ARGS
    | _OUTPUT_ARGS
)
def trace(spark: SparkSession, options: Options) -> None:
    """Show each file's processing status for a completed run, or one of the run's stage reports."""
    reports = Deployment(spark, options.home, options.database).reports(
        Collection(spark, f"{options.home}/collection")
    )
    _output_tsv(reports[options.name], options)


@_register_command(
    _TABLE_FEED_ARGS | _DEPLOYMENT_ARGS | _TRIGGER_ARGS | _CLOCK_ARGS | _OUTPUT_ARGS
)
def run_changes(spark: SparkSession, options: Options) -> None:
    """Run the full pipeline on a change feed and show the summary."""
    changes = read_change_feed(spark, options.feed, options.format)
    deployment = Deployment(
        spark, options.home, options.database, _namespace(options), clock=options.clock
    )
    summary = (
        deployment.follow(changes, options.interval)
        if options.interval
        else deployment.catch_up(changes)
    )
    _output_tsv(summary, options, MONEY_COLUMNS)


@_register_command({"name": {"choices": LIVE_VIEWS}} | _TOPIC_ARGS | _VIEW_ARGS)
def view(spark: SparkSession, options: Options) -> None:
    """Maintain a live view of the topic and show it when the job stops."""
    job = LIVE_VIEWS[options.name](
        open_topic(spark, options.topic).stream(), options.table
    )
    _output_tsv(job.run(options.interval), options)


@_register_command(_TABLE_FEED_ARGS | _VIEW_ARGS)
def order_state(spark: SparkSession, options: Options) -> None:
    """Maintain the latest state of each order from a change feed."""
    changes = read_change_feed(spark, options.feed, options.format)
    _output_tsv(
        orders.order_state_job(changes, options.table, _namespace(options)).run(
            options.interval
        ),
        options,
    )


@_register_command(_TOPIC_ARGS | _DUMP_ARGS | _VIEW_ARGS)
def enrich(spark: SparkSession, options: Options) -> None:
    """Enrich the topic's updates and deletes with the stored order and user."""
    messages = open_topic(spark, options.topic).stream()
    dump = _read_parquet(spark, options.dump, schemas.STORED_ORDER)
    _output_tsv(
        orders.enrich_job(messages, dump, options.table).run(options.interval), options
    )


@_register_command(_LOG_LINES_ARGS | _VIEW_ARGS)
def error_bursts(spark: SparkSession, options: Options) -> None:
    """Record an alert for each burst of errors in the service logs."""
    lines = stream_files(spark, options.lines, schemas.LOG_LINE)
    _output_tsv(
        monitoring.error_bursts_job(lines, options.table).run(options.interval), options
    )


@_register_command(_WAREHOUSE_ARGS | _CLOCK_ARGS)
def summarize(spark: SparkSession, options: Options) -> None:
    """Rebuild the per-user summary."""
    refresh_summary(_warehouse(spark, options), options.clock)


@_register_command({"name": {"choices": REPORTS}} | _WAREHOUSE_ARGS | _OUTPUT_ARGS)
def report(spark: SparkSession, options: Options) -> None:
    """Run a standard report on the warehouse."""
    _output_tsv(
        run_report(_warehouse(spark, options), options.name), options, MONEY_COLUMNS
    )


@_register_command(
    {"statement": {"nargs": "?", "help": "SQL text (default: standard input)"}}
    | _WAREHOUSE_ARGS
    | _OUTPUT_ARGS
)
def sql(spark: SparkSession, options: Options) -> None:
    """Run ad hoc SQL on the warehouse."""
    _output_tsv(
        _warehouse(spark, options).sql(options.statement or sys.stdin.read()), options
    )


@_register_command(_TOPIC_ARGS | _WAREHOUSE_ARGS | _CLOCK_ARGS)
def merge_summary(spark: SparkSession, options: Options) -> None:
    """Append the topic's new orders to the fact table and merge them into the summary."""
    merge_into_summary(
        _warehouse(spark, options),
        open_topic(spark, options.topic).read(),
        options.clock,
    )


@_register_command(_TOPIC_ARGS | _WAREHOUSE_ARGS | _CLOCK_ARGS)
def merge_facts(spark: SparkSession, options: Options) -> None:
    """Apply the topic's inserts, updates and deletes to the fact table."""
    messages = open_topic(spark, options.topic).read()
    merging.merge_into_facts(_warehouse(spark, options).fact, messages, options.clock)


@_register_command(
    {"replica": {"help": "the replica's folder"}} | _DUMP_ARGS | _TOPIC_ARGS
)
def merge_replica(spark: SparkSession, options: Options) -> None:
    """Apply the topic's changes to a replica of the collection."""
    dump = _read_parquet(spark, options.dump, schemas.STORED_ORDER)
    merging.merge_into_replica(
        options.replica, dump, open_topic(spark, options.topic).read()
    )


@_register_command(
    _DUMP_ARGS | _TOPIC_ARGS | _WAREHOUSE_ARGS | _TRIGGER_ARGS | _CLOCK_ARGS
)
def sync(spark: SparkSession, options: Options) -> None:
    """Bootstrap a new warehouse from the dump and keep both its tables in sync with the topic."""
    messages = open_topic(spark, options.topic).stream()
    dump = _read_parquet(spark, options.dump, schemas.STORED_ORDER)
    warehouse_sync_job(messages, dump, _warehouse(spark, options), options.clock).run(
        options.interval
    )


@_register_command(
    {"folder": {}, "--before": {"type": datetime.fromisoformat, "required": True}}
    | _DUMP_ARGS
    | _TOPIC_ARGS
)
def compact_topic(spark: SparkSession, options: Options) -> None:
    """Write a copy of the topic with each document's older events compacted into one, and print its URI."""
    topic = open_topic(spark, options.topic)
    dump = _read_parquet(spark, options.dump, schemas.STORED_ORDER)
    print(
        maintenance.compact_topic(
            topic, dump, options.before, options.folder
        ).folder.uri
    )


@_register_command(_DUMP_ARGS | _WAREHOUSE_ARGS | _CLOCK_ARGS)
def backfill(spark: SparkSession, options: Options) -> None:
    """Append the stored orders that are missing from the fact table."""
    documents = _read_parquet(spark, options.dump, schemas.STORED_ORDER)
    maintenance.backfill(_warehouse(spark, options).fact, documents, options.clock)


@_register_command(_WAREHOUSE_ARGS)
def dedupe(spark: SparkSession, options: Options) -> None:
    """Deduplicate redelivered orders in the fact table."""
    maintenance.remove_repeated_deliveries(_warehouse(spark, options).fact)


@_register_command(
    {"--order-fields": {"help": "like 'currency string'"}, "--item-fields": {}}
    | _TOPIC_ARGS
    | _WAREHOUSE_ARGS
    | _CLOCK_ARGS
)
def evolve(spark: SparkSession, options: Options) -> None:
    """Add order and item fields to the fact table as columns, and append the topic's new orders."""
    added_fields = [
        StructType.fromDDL(ddl) if ddl else StructType()
        for ddl in (options.order_fields, options.item_fields)
    ]
    maintenance.evolve(
        _warehouse(spark, options).fact,
        open_topic(spark, options.topic).read(),
        *added_fields,
        options.clock,
    )


@_register_command(
    {"table": {"help": "the folder of the compacted table"}}
    | _WAREHOUSE_ARGS
    | _OUTPUT_ARGS
)
def compact(spark: SparkSession, options: Options) -> None:
    """Compact the fact rows into a table partitioned by order date."""
    _output_tsv(
        maintenance.compact_by_date(
            _warehouse(spark, options).fact.read(), options.table
        ),
        options,
    )


@_register_command(
    _LOG_LINES_ARGS
    | {"lists": {"help": "service lists as Parquet"}, "folder": {}}
    | _OUTPUT_ARGS
)
def logs(spark: SparkSession, options: Options) -> None:
    """Collect each running service's significant log lines in a new folder."""
    lines = _read_parquet(spark, options.lines, schemas.LOG_LINE)
    service_lists = _read_parquet(spark, options.lists, schemas.SERVICE_LIST)
    _output_tsv(collect_service_logs(lines, service_lists, options.folder), options)


@_register_command(
    {"name": {}, "data_dir": {"help": "a folder of Parquet extracts"}} | _OUTPUT_ARGS
)
def query(spark: SparkSession, options: Options) -> None:
    """Run one of the built-in queries."""
    _output_tsv(find_query(options.name)(spark, options.data_dir), options)


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _namespace(options: Options) -> Namespace:
    return Namespace(options.source_database, options.source_collection)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _output_tsv(
    df: DataFrame, options: Options, money_columns: Sequence[str] = ()
) -> None:
    if options.output:
        export_tsv(df, options.output, money_columns)
        return
    for row in to_tsv_lines(df, money_columns).toLocalIterator():
        print(row.line)
