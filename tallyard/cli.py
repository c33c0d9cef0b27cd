"""Split and roll over partitioned tables, consume device messages, or run a built-in job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import live_tables, loaders, reshape, rollover, split, upkeep
from tallyard.operators.listener import Listener
from tallyard.operators.messages import (
    DEFAULT_MESSAGE_TYPES,
    ListenerSettings,
    Loader,
    MessageTypes,
)
from tallyard.operators.periods import SplitSpec
from tallyard.plans import discover_jobs
from tallyard.session import local_session
from tallyard.sources.period_table import PeriodTable
from tallyard.sources.registry import MAX_MEMBERS
from tallyard.sources.tables import SCHEMAS
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.feed import read_file_stream
from tallyard.streaming.ingest import ListenerStream


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.action(options)


def _run_split(options: Namespace) -> None:
    """Partition a table by period and publish the partitions as a view with the same name."""
    spec = SplitSpec(options.months, options.start, options.end)
    warehouse = _create_warehouse(options)
    table_name = options.table
    if options.source and not (
        warehouse.exists(table_name) or warehouse.registry.layout(table_name)
    ):
        warehouse.attach(
            table_name,
            options.source,
            warehouse.spark.read.parquet(options.source).schema,
        )
    table = split.split_table(
        warehouse, table_name, options.key, options.date_column, spec
    )
    split.manifest(table).orderBy("period_start").show(MAX_MEMBERS, truncate=False)


def _run_roll(options: Namespace) -> None:
    """Add the next period to each view that is due for rollover."""
    roll_args = (
        options.as_of,
        options.lead_days,
        options.view,
        options.months,
        options.catch_up,
    )
    rollover_df = rollover.roll_forward(_create_warehouse(options), *roll_args)
    periods_df = rollover_df.select(
        "member_name", "period_start", "period_end", "failure"
    )
    _report_result(periods_df, failed="failure IS NOT NULL")


def _run_upkeep(options: Namespace) -> None:
    """Roll over the views that are due and backfill their new periods from their backups."""
    status_df = upkeep.run_daily_maintenance(
        _create_warehouse(options), options.as_of, options.months
    )
    _report_result(status_df, failed="status = 'failed'")


def _run_evolve(options: Namespace) -> None:
    """Rename and add columns across all members of a partitioned table."""
    table = PeriodTable.open(_create_warehouse(options), options.table)
    reshape.evolve_columns(table, dict(options.rename), options.add)
    table.view().printSchema()


def _merge(options: Namespace) -> None:
    """Merge a partitioned view and its remaining backup rows back into one regular table."""
    warehouse = _create_warehouse(options)
    reshape.undo_split(warehouse, options.table)
    print(warehouse.definition(options.table))


def _run_drain(options: Namespace) -> None:
    """Consume the messages added to a queue table since the last run."""
    Listener(*_build_listener_args(options)).drain_files(options.queue)


def _run_listen(options: Namespace) -> None:
    """Consume message files as they arrive in a directory."""
    job = ListenerStream(*_build_listener_args(options))
    schema = SCHEMAS["queue_messages"]
    stream_df = read_file_stream(
        job.spark, options.inbox, schema, options.files_per_batch
    )
    job.start(stream_df, options.every).awaitTermination()


def _run_replay(options: Namespace) -> None:
    """Reprocess quarantined messages, for example after accepting a new payload type."""
    outcomes_df = Listener(*_build_listener_args(options)).replay()
    outcomes_df.groupBy("destination", "outcome").count().show(truncate=False)


def _list_jobs(_options: Namespace) -> None:
    """List the built-in jobs with a one-line description of each."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    result_df = discover_jobs()[options.job](
        _get_spark_session(options), options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _get_spark_session(options: Namespace) -> SparkSession:
    return local_session() if options.local else SparkSession.builder.getOrCreate()


def _create_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(options), options.database, options.root)


def _report_result(result_df: DataFrame, failed: str) -> None:
    """Show a job's result, and exit non-zero for the scheduler if any row matches ``failed``."""
    result_df.show(MAX_MEMBERS, truncate=False)
    if not result_df.where(failed).isEmpty():
        raise SystemExit("some views failed; the error log has the reasons")


def _build_listener_args(options: Namespace) -> tuple:
    spark = _get_spark_session(options)
    base_dir = options.folder
    log = None
    typed_loaders = (loaders.SALES, loaders.SESSIONS, loaders.STATUS, loaders.STOCK)
    message_types = MessageTypes(
        options.data_type, options.error_type, options.end_dialog_type
    )
    settings = ListenerSettings(
        (*typed_loaders, *map(Loader, options.accept)), message_types
    )

    def read_parquet(table_name: str, *paths: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[table_name]).parquet(*paths)

    sessions_df = read_parquet("device_sessions", *options.sessions)
    sinks = [
        live_tables.LiveSessions(spark, f"{base_dir}/sessions", sessions_df),
        live_tables.LiveStock(spark, f"{base_dir}/stock"),
    ]
    if options.endpoints:
        read_endpoints = partial(read_parquet, "dialog_endpoints", options.endpoints)
        sinks.append(live_tables.Outbox(spark, f"{base_dir}/outbox", read_endpoints))
    if options.warehouse:
        warehouse = Warehouse(spark, *options.warehouse)
        log = warehouse.log
        if options.receipts:
            receipts_table = PeriodTable.open(warehouse, options.receipts)
            sinks.append(live_tables.LiveReceipts(receipts_table))
    elif options.receipts:
        raise SystemExit("--receipts needs --warehouse")
    return spark, base_dir, settings, log, sinks, options.state_partitions


def _build_parser() -> ArgumentParser:
    spark_parser = ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--local", action="store_true", help="use settings made for one machine"
    )

    warehouse_parser = ArgumentParser(add_help=False, parents=[spark_parser])
    warehouse_parser.add_argument("database", help="the database in Spark's catalog")
    warehouse_parser.add_argument(
        "--root", required=True, help="folder for members, registry and log"
    )

    listener_parser = ArgumentParser(add_help=False, parents=[spark_parser])
    listener_parser.add_argument("folder", help="where the listener keeps its tables")
    listener_parser.add_argument(
        "--accept", nargs="+", default=[], help="more payloads to store whole"
    )
    listener_parser.add_argument(
        "--warehouse",
        nargs=2,
        metavar=("DATABASE", "ROOT"),
        help="share this warehouse's log",
    )
    listener_parser.add_argument(
        "--receipts", help="the warehouse's view that takes the sales"
    )
    listener_parser.add_argument(
        "--sessions", nargs="+", default=[], help="sessions to start from"
    )
    listener_parser.add_argument(
        "--endpoints", help="the known conversations; they get error replies"
    )
    listener_parser.add_argument(
        "--state-partitions", type=int, help="fixed for good once in use"
    )
    listener_parser.add_argument("--data-type", default=DEFAULT_MESSAGE_TYPES.data)
    listener_parser.add_argument("--error-type", default=DEFAULT_MESSAGE_TYPES.error)
    listener_parser.add_argument(
        "--end-dialog-type", default=DEFAULT_MESSAGE_TYPES.end_dialog
    )

    parser = ArgumentParser(prog="tallyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *parents: ArgumentParser) -> Callable:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_argument = add_command("split", _run_split, warehouse_parser)
    add_argument("table")
    add_argument("date_column")
    add_argument(
        "--source", help="the table's Parquet files, if the catalog does not have it"
    )
    add_argument("--key", nargs="+", default=[], help="the table's key columns")
    add_argument("--months", type=int, required=True, help="the width of a period")
    add_argument("--start", type=datetime.fromisoformat, required=True)
    add_argument("--end", type=datetime.fromisoformat, required=True)

    rollover_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    rollover_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="the day"
    )
    rollover_parser.add_argument(
        "--months", type=int, help="use this width instead of the registered one"
    )

    add_command("upkeep", _run_upkeep, rollover_parser)
    add_argument = add_command("roll", _run_roll, rollover_parser)
    add_argument("--lead-days", type=int, default=rollover.LEAD_DAYS)
    add_argument("--view", help="roll only this view")
    add_argument(
        "--catch-up", action="store_true", help="add periods until no view is due"
    )

    add_argument = add_command("evolve", _run_evolve, warehouse_parser)
    add_argument("table")
    add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("OLD", "NEW")
    )
    add_argument(
        "--add",
        default="",
        help='new columns, such as "note string, seen_at timestamp"',
    )

    add_argument = add_command("merge", _merge, warehouse_parser)
    add_argument("table")

    add_argument = add_command("drain", _run_drain, listener_parser)
    add_argument("--queue", required=True, help="the queue's Parquet files")

    add_argument = add_command("listen", _run_listen, listener_parser)
    add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    add_argument("--every", help='keep running and look this often, such as "1 minute"')
    add_argument("--files-per-batch", type=int)

    add_command("replay", _run_replay, listener_parser)
    add_command("list", _list_jobs)

    add_argument = add_command("run", _run, spark_parser)
    add_argument("job", choices=discover_jobs(), metavar="job")
    add_argument("data_dir", help="the folder that holds the input tables")
    add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser
