"""Command-line interface for running the jobs."""

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chargesift.analytics.sql_reports import REPORTS, run_report
from chargesift.operators.cleaning import (
    GLOBAL_DEDUP_KEY,
    DAILY_DEDUP_KEY,
    get_rejected_rows,
)
from chargesift.plans import audit, labelling, runs, withdrawal
from chargesift.plans.compaction import compact
from chargesift.plans.run_files import get_file_outcomes
from chargesift.plans.stages import Stores
from chargesift.queries import discover_queries
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.session import build_session
from chargesift.sources.catalog import read_raw_table, register_store
from chargesift.sources.day_store import MAX_ROWS_PER_FILE
from chargesift.sources.raw_zone import read_zone
from chargesift.sources.tables import create_table
from chargesift.streaming.arrivals import score_arrivals
from chargesift.streaming.runner import run_available_now, start

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50


def run_clean(spark: SparkSession, options: Namespace) -> None:
    """Merge raw rows into the cleaned store."""
    runs.clean_only(_read_raw_data(spark, options), _build_stores(spark, options))


def run_score(spark: SparkSession, options: Namespace) -> None:
    """Score cleaned data for one day (default: today in UTC), for stale days, or for all days."""
    stores = _build_stores(spark, options)
    if options.all_days:
        runs.score_table(stores.cleaned.read(), stores, options.rules)
    elif options.stale_days:
        runs.score_stale_days(stores, options.rules)
    else:
        runs.score_day(stores, options.day, options.rules)


def run_reload(spark: SparkSession, options: Namespace) -> None:
    """Clean all raw rows, then score the affected date partitions."""
    runs.clean_and_score(
        _read_raw_data(spark, options), _build_stores(spark, options), options.rules
    )


def run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Rerun cleaning and scoring for the given date range only."""
    raw_df = _read_raw_data(spark, options)
    stores = _build_stores(spark, options)
    runs.backfill(raw_df, stores, options.first_day, options.last_day, options.rules)


def run_stream(spark: SparkSession, options: Namespace) -> None:
    """Clean and score each file of the raw zone once, as it arrives."""
    reader = spark.readStream.option("maxBytesPerTrigger", options.portion_bytes)
    uploads_df = read_zone(reader, options.zone, with_origin=True)
    writer = score_arrivals(uploads_df, _build_stores(spark, options), options.rules)
    checkpoint_path = f"{options.stores}/progress"
    if options.every:
        start(
            spark, writer.trigger(processingTime=options.every), checkpoint_path
        ).awaitTermination()
    else:
        run_available_now(spark, writer, checkpoint_path)


def run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact date partitions that have too many files in both stores."""
    stores = _build_stores(spark, options)
    for store in (stores.cleaned, stores.scored):
        log.info(
            "compacted %d days of %s",
            len(compact(store, options.max_rows_per_file)),
            store.path,
        )
    stores.refresh_tables()


def run_label(spark: SparkSession, options: Namespace) -> None:
    """Merge fraud verdicts into the labels of both stores."""
    labelling.apply_reports(
        spark.read.parquet(options.reports), _build_stores(spark, options)
    )


def run_withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back uploaded batches in both stores."""
    dedup_key = DAILY_DEDUP_KEY if options.streamed else GLOBAL_DEDUP_KEY
    raw_df = read_raw_table(spark, options.raw_table, "batch_id")
    withdrawal.withdraw(
        raw_df,
        _build_stores(spark, options),
        options.batch_ids,
        options.rules,
        dedup_key,
    )


def run_files(spark: SparkSession, options: Namespace) -> None:
    """List each file read by a run, with its bucket, row counts and run status."""
    _write_or_show(
        get_file_outcomes(_build_stores(spark, options)).orderBy(
            "status", "object_key"
        ),
        options,
    )


def run_audit(spark: SparkSession, options: Namespace) -> None:
    """Check whether each day's scores are in sync with the cleaned store."""
    _write_or_show(
        audit.compare_stores(_build_stores(spark, options)).orderBy(
            "date_partition", ascending=False
        ),
        options,
    )


def run_rejects(spark: SparkSession, options: Namespace) -> None:
    """List the raw rows rejected during cleaning, with their rejection reasons."""
    _write_or_show(get_rejected_rows(_read_raw_data(spark, options)), options)


def run_standing_report(spark: SparkSession, options: Namespace) -> None:
    """Register the scored store as a table and run a report on it."""
    register_store(_build_stores(spark, options).scored, options.table)
    _write_or_show(
        run_report(
            spark, options.name, options.table, options.first_day, options.last_day
        ),
        options,
    )


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run any job or analysis over a folder of Parquet tables."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="chargesift", description="Clean, score and investigate card transactions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_args in arg_adders:
            add_args(subparser)
        return subparser

    add_command("clean", run_clean, _add_source_args, _add_store_args)
    day_group = add_command(
        "score", run_score, _add_store_args, _add_rules_arg
    ).add_mutually_exclusive_group()
    day_group.add_argument("--day", type=date.fromisoformat, help="YYYY-MM-DD")
    day_group.add_argument(
        "--stale-days",
        action="store_true",
        help="days cleaned since they were last scored",
    )
    day_group.add_argument(
        "--all-days",
        action="store_true",
        help="every cleaned day, as after a change of rules",
    )
    add_command("reload", run_reload, _add_source_args, _add_store_args, _add_rules_arg)
    _add_date_range_args(
        add_command(
            "backfill", run_backfill, _add_source_args, _add_store_args, _add_rules_arg
        ),
        required=True,
    )

    stream_parser = add_command("stream", run_stream, _add_store_args, _add_rules_arg)
    stream_parser.add_argument(
        "--zone", required=True, help="folder of JSON and CSV uploads"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files this often, such as '30 seconds'",
    )
    stream_parser.add_argument(
        "--portion-bytes",
        type=int,
        default=2**40,
        help="most bytes of a format to take at once",
    )

    compact_parser = add_command("compact", run_compact, _add_store_args)
    compact_parser.add_argument(
        "--max-rows-per-file", type=int, default=MAX_ROWS_PER_FILE
    )
    label_parser = add_command("label", run_label, _add_store_args)
    label_parser.add_argument(
        "--reports", required=True, help="Parquet table of fraud reports"
    )
    withdraw_parser = add_command(
        "withdraw", run_withdraw, _add_store_args, _add_rules_arg
    )
    withdraw_parser.add_argument("batch_ids", nargs="+", metavar="batch_id")
    withdraw_parser.add_argument(
        "--raw-table",
        required=True,
        help="catalog table of all raw rows, with their batch_id",
    )
    withdraw_parser.add_argument(
        "--streamed", action="store_true", help="the stores were filled by the stream"
    )
    add_command("files", run_files, _add_store_args, _add_output_arg)
    add_command("audit", run_audit, _add_store_args, _add_output_arg)
    add_command("rejects", run_rejects, _add_source_args, _add_output_arg)

    report_parser = add_command(
        "report",
        run_standing_report,
        _add_store_args,
        _add_date_range_args,
        _add_output_arg,
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--table",
        default="scored_transactions",
        help="name to register the scored store under",
    )

    queries = discover_queries()
    query_parser = add_command("query", run_query, _add_output_arg)
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in sorted(queries.items())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises an exception, so the process exits with a non-zero status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chargesift").setLevel(logging.INFO)
    options.run(build_session(), options)


def _add_source_args(options: ArgumentParser) -> None:
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--zone", help="folder of JSON and CSV uploads")
    source_group.add_argument("--raw-table", help="catalog table of raw rows")


def _add_store_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--stores",
        required=True,
        help="folder of the cleaned and scored stores and run reports",
    )
    options.add_argument(
        "--with-hour",
        action="store_true",
        help="the stores keep each row's hour; say so every time",
    )
    options.add_argument(
        "--publish",
        nargs=2,
        metavar=("CLEANED", "SCORED"),
        help="table names to keep current",
    )


def _add_rules_arg(options: ArgumentParser) -> None:
    options.add_argument(
        "--rules",
        type=_read_rules,
        default=STANDARD_RULES,
        help="JSON file of rule settings",
    )


def _add_date_range_args(options: ArgumentParser, required: bool = False) -> None:
    for name in ("--first-day", "--last-day"):
        options.add_argument(
            name,
            type=date.fromisoformat,
            required=required,
            help="YYYY-MM-DD, included",
        )


def _add_output_arg(options: ArgumentParser) -> None:
    options.add_argument(
        "--output",
        help="new folder for the whole result; without it, the first rows are shown",
    )


def _read_raw_data(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.raw_table:
        return read_raw_table(spark, options.raw_table)
    return read_zone(spark.read, options.zone, with_origin=True)


def _build_stores(spark: SparkSession, options: Namespace) -> Stores:
    stores = Stores.under(spark, options.stores, options.with_hour)
    return stores.published_as(*options.publish) if options.publish else stores


def _read_rules(path: str) -> RuleSet:
    return RuleSet.from_settings(json.loads(Path(path).read_text(encoding="utf-8")))


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        create_table(df, options.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
