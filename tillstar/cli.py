"""Command-line interface: `python -m tillstar --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.catalog import JOBS
from tillstar.plans.backfill import backfill
from tillstar.plans.deliveries import apply_delivery, apply_exports
from tillstar.plans.end_to_end import load_exports
from tillstar.plans.publish import publish
from tillstar.plans.star import Star, open_star
from tillstar.quality.comparison import compare_stars
from tillstar.reports.load_checks import row_counts
from tillstar.schema import RAW_COLUMNS, to_ddl
from tillstar.session import build_session
from tillstar.sources.database import Database
from tillstar.sources.database_star import read_database_star
from tillstar.sources.exports import EXPORT_PATTERN, open_exports
from tillstar.sources.tables import STAR_TABLES, read_star
from tillstar.sources.topics import open_topic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.database_load import DatabaseLoad
from tillstar.streaming.feeds import (
    CsvFolderLoad,
    EnrichedSales,
    ProductDimension,
    forward_deduplicated_messages,
)
from tillstar.streaming.job import StreamJob
from tillstar.streaming.live_totals import (
    CountryRevenue,
    HourlyStoreRevenue,
    RejectRates,
)
from tillstar.streaming.operations import MonitoredStarLoad, get_load_history
from tillstar.streaming.sequences import CustomerSessions, PriceChanges
from tillstar.streaming.star_load import StarLoad

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "TILLSTAR_DB_PASSWORD"

_LIVE_TABLES = {
    "products": ProductDimension,
    "hourly-revenue": HourlyStoreRevenue,
    "reject-rates": RejectRates,
    "sessions": CustomerSessions,
    "price-changes": PriceChanges,
}
_STAR_DEPENDENT_LIVE_TABLES = {
    "country-revenue": CountryRevenue,
    "enriched-sales": EnrichedSales,
}
_DATA_HELP = "a folder of <table>.parquet, or a warehouse that holds a star"


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish CSV exports to a topic as keyed JSON messages."""
    publish(
        spark,
        open_exports(args.exports, args.pattern),
        open_topic(args.topic),
        args.unsent,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic into the star schema."""
    topic = open_topic(args.topic, args.per_batch)
    resolved_topic = topic.for_load_at(spark, args.target)
    if args.every and resolved_topic != topic:
        raise ValueError(
            "a restart drill began this load on a copy of the topic; omit --every"
        )
    options = {
        name: getattr(args, name) for name in ("start_from", "replace", "strict")
    }
    job = (
        MonitoredStarLoad(spark, topic, **options)
        if args.backlog
        else StarLoad(**options)
    )
    _run_stream(job, resolved_topic.read_stream(spark), args)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a topic's unprocessed messages into the star schema in one batch."""
    star = _get_required_star(spark, args)
    messages_df = open_topic(args.topic).read(spark)
    apply_delivery(star, messages_df, supersede=args.newest, strict=args.strict)
    row_counts(star.tables()).show()


def _merge_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge unprocessed CSV export records into the star schema in one batch."""
    star = _get_required_star(spark, args)
    apply_exports(star, open_exports(args.exports, args.pattern), args.strict)
    row_counts(star.tables()).show()


def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic into a relational database's star schema; write rejects to the warehouse."""
    _run_stream(
        DatabaseLoad(_build_database(args)), _read_message_stream(spark, args), args
    )


def _import_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a relational database's star schema into a warehouse, replacing any existing one."""
    star = Star(Warehouse(spark, args.target))
    star.restore(read_database_star(spark, _build_database(args)))
    star.verify_keys()
    star.warehouse.commit()
    row_counts(star.tables()).show()


def _load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish CSV exports, load them into a new star schema and print both validation reports."""
    reports = load_exports(spark, open_exports(args.exports, args.pattern), args.target)
    for table, row_count in reports.row_counts.items():
        print(f"{table:<14}{row_count:>14}")
    reports.top_countries.show(truncate=False)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star schema in one batch from archived CSV rows."""
    raw_df = spark.read.schema(to_ddl(RAW_COLUMNS["export_rows"])).parquet(args.rows)
    row_counts(
        backfill(raw_df, Warehouse(spark, args.target), args.strict).tables()
    ).show()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a landing directory and load the sales from each new CSV export once."""
    exports = open_exports(args.exports, args.pattern, args.per_batch)
    _run_stream(CsvFolderLoad(), exports.read_stream(spark), args)


def _stream_live_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a live table from a topic."""
    if args.table in _LIVE_TABLES:
        job = _LIVE_TABLES[args.table]()
    elif args.star:
        job = _STAR_DEPENDENT_LIVE_TABLES[args.table](args.star)
    else:
        raise ValueError(f"{args.table} needs --star")
    _run_stream(job, _read_message_stream(spark, args), args)


def _dedupe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forward a topic to a topic directory, dropping duplicates caused by producer retries."""
    messages_df = _read_message_stream(spark, args)
    forward_deduplicated_messages(
        messages_df, args.target, args.progress, args.every
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the dimension tables and print the superseded directories."""
    star = Star(Warehouse(spark, args.target))
    star.compact_dimensions()
    star.warehouse.commit()
    for folder in star.warehouse.superseded_folders():
        print(folder)


def _show_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest batches of a star schema load, which may still be running."""
    _write_or_show(
        get_load_history(Warehouse(spark, args.data)).orderBy(
            "started_at", ascending=False
        ),
        args,
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count differing rows per table between two star schemas, ignoring surrogate keys."""
    _write_or_show(
        compare_stars(read_star(spark, args.data), read_star(spark, args.other)), args
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL against the six star schema tables."""
    for name, df in read_star(spark, args.data).items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job listed by the `jobs` command."""
    options = {
        name: value for name in ("target", "strict") if (value := getattr(args, name))
    }
    job = JOBS[args.job]
    if unsupported := sorted(options.keys() - inspect.signature(job).parameters.keys()):
        raise ValueError(f"{args.job} takes no --{unsupported[0]}")
    _write_or_show(job(spark, args.data, **options), args)


def _get_required_star(spark: SparkSession, args: argparse.Namespace) -> Star:
    star = open_star(spark, args.start_from or args.target, args.target)
    star.warehouse.ensure(*STAR_TABLES.values())
    return star


def _build_database(args: argparse.Namespace) -> Database:
    password = os.environ.get(PASSWORD_ENV_VAR)
    limits = args.batch_size, args.connections
    return Database(args.url, args.user, password, *limits, args.jdbc_class)


def _read_message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return open_topic(args.topic, args.per_batch).read_stream(spark)


def _run_stream(job: StreamJob, stream_df: DataFrame, args: argparse.Namespace) -> None:
    job.start(stream_df, args.target, args.progress, args.every).awaitTermination()


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    exports = argparse.ArgumentParser(add_help=False)
    exports.add_argument(
        "exports", help="a folder of CSV files, or a .parquet archive of them"
    )
    exports.add_argument(
        "--pattern", default=EXPORT_PATTERN, help="the file names that count"
    )
    rows = argparse.ArgumentParser(add_help=False)
    rows.add_argument(
        "rows", help="Parquet rows of source_file, row_no and the 49 fields"
    )
    topic = argparse.ArgumentParser(add_help=False)
    topic.add_argument("topic", help="a folder of messages, or kafka://host:port/topic")
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("target", help="the warehouse folder to write")
    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument("target", help="the folder to write")
    stream.add_argument(
        "--progress", help="where progress is kept; by default inside the target"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch every '10 seconds', say"
    )
    stream.add_argument(
        "--per-batch", type=int, help="the most files, or Kafka messages, a batch"
    )
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument("--url", required=True, help="the JDBC address")
    database.add_argument(
        "--user", help=f"the password is read from {PASSWORD_ENV_VAR}"
    )
    database.add_argument("--batch-size", type=int, default=Database.batch_size)
    database.add_argument(
        "--connections", type=int, default=Database.connections, help="per table"
    )
    database.add_argument(
        "--jdbc-class", help="such as org.postgresql.Driver, with --packages"
    )
    strict = argparse.ArgumentParser(add_help=False)
    strict.add_argument(
        "--strict", action="store_true", help="fail if any constraint is broken"
    )
    base = argparse.ArgumentParser(add_help=False)
    base.add_argument("--start-from", help="build on this star instead of an empty one")
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("data", help=_DATA_HELP)
    result.add_argument("--output", help="write the result to this new Parquet folder")
    result.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="tillstar")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the reports, audits, repairs and models.")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    publish_cmd = add_command("publish", _publish, exports, topic)
    publish_cmd.add_argument(
        "--unsent", help="the table for records that are too large; Kafka needs one"
    )
    merge_cmd = add_command("merge", _merge, topic, warehouse, base, strict)
    merge_cmd.add_argument(
        "--newest", action="store_true", help="let it win over all that is stored"
    )
    add_command("merge-exports", _merge_exports, exports, warehouse, base, strict)
    load_cmd = add_command("load", _load, topic, stream, base, strict)
    load_cmd.add_argument(
        "--replace", action="store_true", help="let a first run drop a stored star"
    )
    load_cmd.add_argument(
        "--backlog", action="store_true", help="note the backlog of every batch"
    )
    add_command("load-database", _load_database, topic, stream, database)
    add_command("import-database", _import_database, warehouse, database)
    add_command("load-exports", _load_exports, exports, warehouse)
    add_command("backfill", _backfill, rows, warehouse, strict)
    add_command("watch", _watch, exports, stream)
    follow_cmd = add_command("follow", _stream_live_table, topic, stream)
    follow_cmd.add_argument(
        "--table", required=True, choices=[*_LIVE_TABLES, *_STAR_DEPENDENT_LIVE_TABLES]
    )
    follow_cmd.add_argument("--star", help=_DATA_HELP)
    add_command("dedupe", _dedupe, topic, stream)
    add_command("tidy", _compact, warehouse)
    add_command("history", _show_history, result)
    add_command("compare", _compare, result).add_argument("other", help=_DATA_HELP)
    add_command("sql", _run_sql, result).add_argument("statement")
    run_cmd = add_command("run", _run_job, result, strict)
    run_cmd.add_argument("job", choices=JOBS, metavar="job")
    run_cmd.add_argument(
        "--target", help="where the job writes its tables; by default to scratch"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(f"tillstar {args.command}"), args)
    except KeyboardInterrupt:
        log.info("Stopped by the user")
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
