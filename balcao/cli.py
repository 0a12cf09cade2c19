"""Command-line interface. Run ``python -m balcao <command>``, or pass ``balcao/__main__.py`` to ``spark-submit``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from balcao.audits import keys, privacy, reconciliation, values
from balcao.defaults import CALENDAR_START, LOOKBACK_DAYS
from balcao.model.dimensions import get_calendar_period
from balcao.model.star import StarSchema
from balcao.plans.backfill import backfill
from balcao.plans.catch_up import catch_up
from balcao.plans.erasure import erase_customers
from balcao.plans.full_load import full_load, rebuild_from_trusted
from balcao.plans.ingest import ingest_export, ingest_export_files, read_ingested_lines
from balcao.plans.masking import mask_taxpayer_numbers
from balcao.plans.refresh import refresh
from balcao.plans.run import RunContext
from balcao.plans.summaries import compute_table_totals
from balcao.semantic.dictionary import UnsupportedQuestionError
from balcao.semantic.measure import Question, ask, aggregate_from_fact
from balcao.session import build_session
from balcao.sources import raw, tables
from balcao.sources.compaction import compact, count_files_per_partition
from balcao.sources.feed import stream_feed
from balcao.sources.schemas import SchemaError
from balcao.sources.warehouse import MissingTableError, Warehouse
from balcao.streaming.customers import keep_customers_current, seed_customers
from balcao.streaming.event_log import keep_event_log
from balcao.streaming.hourly import keep_hourly_monitor
from balcao.streaming.invoices import keep_item_milestones
from balcao.streaming.revenue import keep_revenue_current
from balcao.streaming.trusted import keep_trusted_current

Arguments = argparse.Namespace

STREAMS = {
    "event-log": keep_event_log,
    "trusted": keep_trusted_current,
    "revenue": keep_revenue_current,
    "hourly": keep_hourly_monitor,
    "invoices": keep_item_milestones,
    "customers": keep_customers_current,
}

AUDITS: dict[str, Callable[[Warehouse, RunContext], DataFrame]] = {
    "values": lambda warehouse, _: values.find_unknown_source_values(
        warehouse.read(tables.TRUSTED)
    ),
    "labels": lambda warehouse, _: values.find_unknown_labels(
        warehouse.read_all(tables.DIMENSIONS + tables.MARTS)
    ),
    "grain": lambda warehouse, _: keys.summarize_grain(
        warehouse.read_all(tables.CORE_TABLES)
    ),
    "mart-grain": lambda warehouse, _: keys.check_mart_grains(
        warehouse.read_all(tables.MARTS)
    ),
    "item-grain": lambda warehouse, _: keys.find_item_grain_violations(
        warehouse.read(tables.TRUSTED)
    ),
    "foreign-keys": lambda warehouse, _: keys.find_orphan_fact_rows(
        StarSchema.stored(warehouse)
    ),
    "fan-out": lambda warehouse, _: keys.find_ambiguous_keys(
        warehouse.read(tables.TRUSTED)
    ),
    "orders": lambda warehouse, _: keys.find_inconsistent_orders(
        warehouse.read(tables.TRUSTED)
    ),
    "layers": lambda warehouse, run: reconciliation.reconcile_revenue_by_layer(
        warehouse, get_calendar_period(run.run_date, run.calendar_start)
    ),
    "rebuild": reconciliation.differences_from_rebuild,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Exit with an error message and status 1 on invalid input or an unsupported question."""
    args = _build_parser().parse_args(argv)
    warehouse = Warehouse(spark or build_session(), args.warehouse)
    try:
        report = args.command(warehouse, args)
        if report is not None and args.output:
            report.write.parquet(args.output)
        elif report is not None:
            report.show(args.show, truncate=False)
    except (
        AnalysisException,
        MissingTableError,
        SchemaError,
        UnsupportedQuestionError,
    ) as error:
        raise SystemExit(f"balcao: {error}") from error


def _full_load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """build all twelve tables from the raw order items"""
    full_load(warehouse, _read_input(warehouse, args), _build_run(args))
    return compute_table_totals(warehouse)


def _refresh(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """bring all tables up to date from the raw table's recent days, or finish a refresh that stopped"""
    refresh(warehouse, _read_input(warehouse, args), _build_run(args))
    return compute_table_totals(warehouse)


def _propagate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """bring the other tables up to date from the trusted table's recent days"""
    refresh(warehouse, None, _build_run(args))
    return compute_table_totals(warehouse)


def _rebuild(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """build dimensions, fact and marts anew from the stored trusted table"""
    rebuild_from_trusted(warehouse, _build_run(args))
    return compute_table_totals(warehouse)


def _backfill(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """reload the trusted table from a date on, and rebuild the other tables"""
    backfill(warehouse, _read_input(warehouse, args), args.start, _build_run(args))
    return _rebuild(warehouse, args)


def _catch_up(warehouse: Warehouse, args: Arguments) -> None:
    """apply the change feed's missed deliveries to the trusted table"""
    catch_up(
        warehouse,
        _read_input(warehouse, args, raw.FEED),
        args.through,
        args.lookback_days,
    )


def _ingest(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """load a text export into the raw layer"""
    if args.text:
        ingest_export_files(warehouse, args.input)
    else:
        ingest_export(warehouse, _read_input(warehouse, args, raw.EXPORT_LINES))
    return read_ingested_lines(warehouse).groupBy("situacao").count()


def _erase(warehouse: Warehouse, args: Arguments) -> None:
    """erase the customers whose registry records ask for it, and keep them out of all later loads"""
    erase_customers(
        warehouse,
        raw.CUSTOMER_REGISTRY.read(warehouse.spark, args.input),
        args.run_date,
    )


def _mask(warehouse: Warehouse, args: Arguments) -> None:
    """mask the taxpayer numbers inside stored coupons and tracking text"""
    mask_taxpayer_numbers(warehouse, _build_run(args))


def _compact(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """merge the small files of the event log"""
    compact(warehouse, tables.EVENT_LOG)
    return count_files_per_partition(warehouse, tables.EVENT_LOG)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """run a streaming job on the change feed's landing folder"""
    if args.job == "customers" and not warehouse.exists(tables.LIVE_CUSTOMERS):
        seed_customers(warehouse.read(tables.TRUSTED), warehouse)
    feed = stream_feed(warehouse.spark, args.input, args.files_per_batch)
    STREAMS[args.job](feed, warehouse, args.interval).awaitTermination()


def _audit(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """check the stored tables"""
    return AUDITS[args.check](warehouse, _build_run(args))


def _privacy(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """show which of the raw and stored tables hold a forbidden column"""
    return privacy.check_forbidden_columns(warehouse, args.input)


def _ask(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """answer a metric question from the stored table that suits each metric"""
    question = Question(args.metrics, args.by, dict(args.where), args.top)
    return (
        aggregate_from_fact(StarSchema.stored(warehouse), question)
        if args.exact
        else ask(warehouse, question)
    )


def _read_input(
    warehouse: Warehouse, args: Arguments, source: raw.RawInput = raw.SALES
) -> DataFrame:
    return source.read(warehouse.spark, args.input)


def _build_run(args: Arguments) -> RunContext:
    return RunContext(args.run_date, args.lookback_days, args.calendar_start)


def _parse_days(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError("expected a number of days, 0 or more")
    return int(text)


def _parse_equality_filter(text: str) -> tuple[str, str]:
    field, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected FIELD=VALUE")
    return field, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="balcao", description="Load, check and query the sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, input_help: str | None, with_dates: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, lookback_days=LOOKBACK_DAYS)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
        if input_help:
            subparser.add_argument(
                "--input", required=True, help=f"Parquet path of {input_help}"
            )
        if with_dates:
            subparser.add_argument(
                "--run-date",
                required=True,
                type=date.fromisoformat,
                help="the run's today",
            )
            subparser.add_argument(
                "--calendar-start", type=date.fromisoformat, default=CALENDAR_START
            )
        subparser.add_argument(
            "--output",
            help="write the report to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=100, metavar="ROWS", help="report rows to show"
        )
        return subparser

    sales_help = "the raw order items"
    feed_help = "the change feed"
    add_command("full-load", _full_load, sales_help)
    add_command("refresh", _refresh, sales_help).add_argument(
        "--lookback-days", type=_parse_days
    )
    add_command("propagate", _propagate, None).add_argument(
        "--lookback-days", type=_parse_days
    )
    add_command("rebuild", _rebuild, None)
    add_command("backfill", _backfill, sales_help).add_argument(
        "--start", required=True, type=date.fromisoformat
    )
    subparser = add_command("catch-up", _catch_up, feed_help, with_dates=False)
    subparser.add_argument(
        "--through", type=date.fromisoformat, help="last delivery to apply"
    )
    subparser.add_argument("--lookback-days", type=_parse_days)
    subparser = add_command("ingest", _ingest, "the export's lines", with_dates=False)
    subparser.add_argument(
        "--text",
        action="store_true",
        help="the input is the export's text files themselves",
    )
    add_command("erase", _erase, "the customer registry")
    add_command("mask", _mask, None)
    add_command("compact", _compact, None, with_dates=False)
    subparser = add_command("stream", _stream, feed_help, with_dates=False)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "--interval",
        help='such as "5 minutes"; without it, stop when all has been read',
    )
    subparser.add_argument("--files-per-batch", type=int)
    add_command("audit", _audit, None).add_argument("check", choices=AUDITS)
    add_command("privacy", _privacy, sales_help, with_dates=False)
    subparser = add_command("ask", _ask, None, with_dates=False)
    subparser.add_argument("metrics", nargs="+")
    subparser.add_argument("--by", nargs="+", default=[], metavar="FIELD")
    subparser.add_argument(
        "--where",
        nargs="+",
        default=[],
        type=_parse_equality_filter,
        metavar="FIELD=VALUE",
    )
    subparser.add_argument(
        "--top", type=int, help="keep the groups that lead in the first metric"
    )
    subparser.add_argument(
        "--exact",
        action="store_true",
        help="count from order items instead of summing a mart",
    )
    return parser
