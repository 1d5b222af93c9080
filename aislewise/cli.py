"""Run retail and supply-chain jobs on Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislewise.catalog import discover_queries
from aislewise.plans.cart.events import publish_survey
from aislewise.plans.dashboards.refresh import PROCESSED_SURVEY, refresh_shopper_reports
from aislewise.plans.landing.checks import quarantine_malformed_records
from aislewise.plans.landing.ingest import ingest_files
from aislewise.plans.segments.model import SEGMENT_MODEL, SegmentModel
from aislewise.plans.supply import catch_up, star_schema
from aislewise.plans.supply.refresh import (
    apply_updates,
    refresh_supply_chain,
    compute_stored_totals,
)
from aislewise.session import build_session
from aislewise.sinks.lake import Lake, temporary_lakes
from aislewise.sources.csv_files import CsvSource, select_by_header
from aislewise.sources.feeds import INVENTORY, ORDERS
from aislewise.sources.landing import read_landing_folder
from aislewise.sources.streams import Inbox, subscribe
from aislewise.sources.survey import read_survey
from aislewise.sources.tables import TABLE_SCHEMAS
from aislewise.streaming import (
    cart_archive,
    cart_counts,
    cart_windows,
    dead_letters,
    order_files,
    recommendations,
    supply_boards,
)

Command = Callable[[argparse.Namespace], None]


def _start_segment_counts(
    messages: DataFrame, lake: Lake, every: str | None
) -> StreamingQuery:
    model = SegmentModel.load(messages.sparkSession, lake.model(SEGMENT_MODEL))
    return cart_counts.start_segment_counts(messages, model, lake, every)


def _start_effectiveness_report(
    responses: DataFrame, lake: Lake, every: str | None
) -> StreamingQuery:
    history = responses.sparkSession.read.parquet(lake.processed(PROCESSED_SURVEY))
    return recommendations.start_effectiveness_report(history, responses, lake, every)


_CART_JOBS = {
    "counts": cart_counts.start_reason_counts,
    "distinct-counts": cart_counts.start_distinct_counts,
    "segment-counts": _start_segment_counts,
    "frequent-reasons": cart_counts.start_frequent_reasons,
    "hourly-trend": cart_windows.start_hourly_trend,
    "closed-hours": cart_windows.start_closed_hours,
    "triage": dead_letters.start_message_triage,
}

# File-source streaming jobs, each paired with the raw table that defines its input schema.
_FOLDER_JOBS = {
    "status-board": (supply_boards.start_status_board, "supply_order_updates"),
    "reorder-alerts": (supply_boards.start_reorder_alerts, "inventory_raw"),
    "recommendations": (_start_effectiveness_report, "survey_responses"),
    "cart-deliveries": (cart_archive.start_appending, "cart_deliveries"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_queries(_arguments: argparse.Namespace) -> None:
    """List the queries that run on a folder of raw tables."""
    for name, query in discover_queries().items():
        print(f"{name:38}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a query on a folder of raw tables."""
    spark = _create_session(arguments)
    with temporary_lakes(spark):
        result = discover_queries()[arguments.name](spark, arguments.data)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show()


def _ingest(arguments: argparse.Namespace) -> None:
    """Promote the landed CSV files to the processed zone, and quarantine malformed records."""
    spark = _create_session(arguments)
    files = read_landing_folder(spark, arguments.landing)
    lake = Lake.at(spark, arguments.lake)
    quarantine_malformed_records(files, lake)
    ingest_files(files, lake).groupBy("feed").sum("records", "null_fields").show()


def _refresh_supply_chain(arguments: argparse.Namespace) -> None:
    """Curate and serve the order and inventory extracts."""
    spark = _create_session(arguments)
    lake = Lake.at(spark, arguments.lake)
    refresh_supply_chain(spark, arguments.orders, arguments.inventory, lake)
    compute_stored_totals(spark, lake).show()


def _apply_updates(arguments: argparse.Namespace) -> None:
    """Merge order updates into the current orders."""
    spark = _create_session(arguments)
    apply_updates(spark.read.parquet(arguments.input), Lake.at(spark, arguments.lake))


def _run_incremental_load(arguments: argparse.Namespace) -> None:
    """Incrementally load order updates and landed files, and publish the warehouse summary."""
    spark = _create_session(arguments)
    lake = Lake.at(spark, arguments.lake)
    if arguments.extracts:
        feeds = zip(arguments.extracts, (ORDERS, INVENTORY))
        extracts = (
            select_by_header(source.read(spark), feed.columns) for source, feed in feeds
        )
        catch_up.store_extracts(*extracts, lake)
    deliveries = read_landing_folder(spark, arguments.landing)
    catch_up.catch_up(spark.read.parquet(arguments.input), deliveries, lake).show()


def _load_star_schema(arguments: argparse.Namespace) -> None:
    """Load fact and dimension tables from the orders and lots as of the last catch-up run."""
    spark = _create_session(arguments)
    lake = Lake.at(spark, arguments.lake)
    orders = catch_up.read_current_orders(spark, lake)
    lots = catch_up.read_current_lots(spark, lake)
    star_schema.load_star_schema(orders, lots, lake)


def _compact_archive(arguments: argparse.Namespace) -> None:
    """Compact the appended cart deliveries into the daily archive."""
    spark = _create_session(arguments)
    cart_archive.compact_archive(spark, Lake.at(spark, arguments.lake))


def _refresh_shopper_reports(arguments: argparse.Namespace) -> None:
    """Serve segments, recommendation effectiveness and abandonment counts from a survey export."""
    spark = _create_session(arguments)
    refresh_shopper_reports(spark, arguments.survey, Lake.at(spark, arguments.lake))


def _fit_segments(arguments: argparse.Namespace) -> None:
    """Fit and save the segment model that scores live cart messages."""
    spark = _create_session(arguments)
    model = SegmentModel.fit(read_survey(spark, arguments.survey))
    model.save(Lake.at(spark, arguments.lake).model(SEGMENT_MODEL))


def _publish_survey(arguments: argparse.Namespace) -> None:
    """Send a survey export as cart messages."""
    survey = read_survey(_create_session(arguments), arguments.survey)
    publish_survey(survey, arguments.format, dict(arguments.option))


def _stream_carts(arguments: argparse.Namespace) -> None:
    """Run a streaming job over the cart messages."""
    spark = _create_session(arguments)
    messages = subscribe(spark, arguments.format, dict(arguments.option))
    start_job = _CART_JOBS[arguments.cart_job]
    query = start_job(messages, Lake.at(spark, arguments.lake), arguments.every)
    query.awaitTermination()
    if dropped := cart_windows.count_dropped_late_rows(query):
        print(f"Dropped {dropped} late rows")


def _stream_folder(arguments: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    spark = _create_session(arguments)
    start_job, table = _FOLDER_JOBS[arguments.folder_job]
    input_stream = Inbox(spark, arguments.input, TABLE_SCHEMAS[table]).stream()
    start_job(
        input_stream, Lake.at(spark, arguments.lake), arguments.every
    ).awaitTermination()


def _stream_order_files(arguments: argparse.Namespace) -> None:
    """Curate order files as they land."""
    spark = _create_session(arguments)
    deliveries = read_landing_folder(spark, arguments.landing, streaming=True)
    lake = Lake.at(spark, arguments.lake)
    order_files.start_order_file_curation(
        deliveries, lake, arguments.every
    ).awaitTermination()


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_spec = {
        "type": _parse_conf_entry,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    csv_source_spec = {
        "type": CsvSource,
        "required": True,
        "help": "a CSV file, folder or glob",
    }
    argument_specs = {
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "a name from 'queries'",
        },
        "cart_job": {"choices": _CART_JOBS},
        "folder_job": {"choices": _FOLDER_JOBS},
        "--input": {
            "required": True,
            "help": "a Parquet folder with a raw table's columns",
        },
        "--data": {"required": True, "help": "the folder of raw tables"},
        "--output": {
            "help": "a new Parquet folder for the result; by default it is shown"
        },
        "--lake": {"required": True, "help": "the folder that holds the lake's zones"},
        "--landing": {
            "required": True,
            "help": "a folder laid out as FEED/DELIVERY/FILE_NAME",
        },
        "--orders": csv_source_spec,
        "--inventory": csv_source_spec,
        "--survey": csv_source_spec,
        "--extracts": {
            "type": CsvSource,
            "nargs": 2,
            "metavar": ("ORDERS", "INVENTORY"),
            "help": "new CSV extracts; by default the stored ones stay",
        },
        "--format": {
            "required": True,
            "help": "a Spark connector, such as kafka or parquet",
        },
        "--option": {**key_value_spec, "help": "an option for the connector"},
        "--every": {"help": "keep running at an interval such as '1 minute'"},
    }
    commands: dict[str, tuple[Command, list[str]]] = {
        "queries": (_list_queries, []),
        "query": (_run_query, ["name", "--data", "--output"]),
        "ingest": (_ingest, ["--landing", "--lake"]),
        "supply-chain": (_refresh_supply_chain, ["--orders", "--inventory", "--lake"]),
        "order-updates": (_apply_updates, ["--input", "--lake"]),
        "catch-up": (
            _run_incremental_load,
            ["--extracts", "--input", "--landing", "--lake"],
        ),
        "star-schema": (_load_star_schema, ["--lake"]),
        "compact-archive": (_compact_archive, ["--lake"]),
        "shopper-reports": (_refresh_shopper_reports, ["--survey", "--lake"]),
        "fit-segments": (_fit_segments, ["--survey", "--lake"]),
        "publish-survey": (_publish_survey, ["--survey", "--format", "--option"]),
        "cart-stream": (
            _stream_carts,
            ["cart_job", "--format", "--option", "--lake", "--every"],
        ),
        "follow": (_stream_folder, ["folder_job", "--input", "--lake", "--every"]),
        "order-files": (_stream_order_files, ["--landing", "--lake", "--every"]),
    }
    parser = argparse.ArgumentParser(prog="aislewise", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    parser.add_argument("--conf", **key_value_spec, help="a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **argument_specs[flag])
    return parser
