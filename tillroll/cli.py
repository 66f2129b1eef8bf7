"""Command-line interface with one subcommand per job type."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillroll.functions.times import parse_duration
from tillroll.jobs import batch, incremental
from tillroll.operators.activity import Windows
from tillroll.plans.registry import PLANS, describe_plans
from tillroll.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA
from tillroll.session import build_spark_session, tune_shuffle_partitions
from tillroll.settings import (
    Settings,
    SettingsError,
    read_file_layer,
    read_packaged_layer,
)
from tillroll.sources.decoding import encode_orders
from tillroll.sources.files import FileSource, FileTarget, read_lines
from tillroll.sources.filesystem import Folder
from tillroll.sources.topics import FolderTopic, open_topic
from tillroll.streaming import activity, alerts, enrichment, feeds, sales

# Default broker and topics for local development.
ORDERS_TOPIC = "kafka://localhost:29092/orders"
PRODUCTS_TOPIC = "kafka://localhost:29092/products"
RESULTS_TOPIC = "kafka://localhost:29092/processed_orders"

STREAM_JOBS = {
    "location-activity": activity.location_activity,
    "live-location-activity": activity.live_location_activity,
    "tumbling-sellers": activity.tumbling_sellers,
    "order-time-activity": activity.order_time_activity,
    "parsed-orders": feeds.parsed_orders,
    "orders-archive": feeds.orders_archive,
    "dedup-orders": feeds.dedup_orders,
    "product-catalog": feeds.product_catalog,
    "feed-health": feeds.feed_health,
    "sales-summary": sales.sales_summary,
    "category-sales": sales.category_sales,
    "top-products": sales.top_products,
    "seller-sessions": sales.seller_sessions,
    "price-changes": alerts.price_changes,
    "quick-cancellations": alerts.quick_cancellations,
    "location-alerts": alerts.location_alerts,
    "enriched-orders": enrichment.enriched_orders,
}

_DEFAULT_SOURCES = {"product-catalog": PRODUCTS_TOPIC}
_DEFAULT_OUTPUTS = {"location-activity": RESULTS_TOPIC}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Exit with 2 for bad arguments, or 1 for bad settings or missing inputs."""
    args = build_parser().parse_args(argv)
    if args.command == "plans":
        print(describe_plans())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = build_spark_session(f"tillroll {args.command}", args.local_mode)
    tune_shuffle_partitions(
        spark,
        sum(Folder(spark, path).size() for path in _get_shuffle_input_paths(args)),
    )
    try:
        args.run(spark, args)
    except (SettingsError, AnalysisException, FileExistsError) as error:
        print(f"tillroll {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Subcommands that need Spark set ``run`` to their handler."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, with_config: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "-l", "--local-mode", action="store_true", help="run on this machine"
        )
        if with_config:
            subparser.add_argument(
                "--config", help="TOML file of job settings, which win"
            )
            subparser.add_argument(
                "--common-config", help="TOML file to use as the common settings"
            )
        return subparser.add_argument

    files_kwargs = {
        "nargs": "+",
        "required": True,
        "metavar": "PATH",
        "help": "files, folders or globs",
    }
    folder_kwargs = {"required": True, "metavar": "FOLDER"}
    topic_kwargs = {"metavar": "TOPIC", "help": "kafka://host:port/topic or a folder"}

    add_arg = add_command("batch", _batch, with_config=True)
    add_arg("--orders-source-file", **files_kwargs)
    add_arg("--products-source-file", **files_kwargs)

    add_arg = add_command("price-log", _price_log, with_config=True)
    add_arg("--orders-source-file", **files_kwargs)

    add_arg = add_command("convert", _convert, with_config=True)
    add_arg("dataset", help="a dataset that the settings declare")
    add_arg("--source-file", **files_kwargs)

    add_arg = add_command("validate", _validate)
    add_arg("--orders-source-file", **files_kwargs)
    add_arg("--accepted", **folder_kwargs)
    add_arg("--quarantine", **folder_kwargs)

    add_arg = add_command("load-orders", _load_orders, with_config=True)
    add_arg("--orders-source-file", **files_kwargs)
    add_arg("--store", **folder_kwargs)

    add_arg = add_command("load-products", _load_products, with_config=True)
    add_arg("--products-source-file", **files_kwargs)
    add_arg("--store", **folder_kwargs)

    add_arg = add_command("export", _export)
    add_arg("table", choices=["history", "summary", "price_log", "statuses", "catalog"])
    add_arg("--store", **folder_kwargs)
    add_arg("--output", **folder_kwargs)

    add_arg = add_command("publish", _publish)
    add_arg("--orders-table", **files_kwargs)
    add_arg("--topic", type=open_topic, default=ORDERS_TOPIC, **topic_kwargs)

    add_arg = add_command("stream", _stream)
    add_arg("job", choices=STREAM_JOBS)
    add_arg("--source", type=open_topic, **topic_kwargs)
    add_arg("--output", help="a folder; for location-activity a topic")
    add_arg(
        "--checkpoint",
        metavar="FOLDER",
        help="where the job keeps its progress and state",
    )
    add_arg(
        "--export",
        metavar="FOLDER",
        help="don't run; write the result so far as plain Parquet",
    )
    add_arg(
        "--products",
        type=open_topic,
        metavar="TOPIC",
        help="second topic of enriched-orders",
    )
    add_arg(
        "--catalog",
        metavar="PATH",
        help="Parquet table of products, for category-sales",
    )
    add_arg(
        "--windows",
        nargs=3,
        type=_duration_text,
        metavar=("LENGTH", "SLIDE", "WAIT"),
        help="instead of '5 minutes' '1 minute' '20 seconds'",
    )
    add_arg(
        "--skip-unreadable",
        action="store_true",
        help="leave them out of location activity",
    )
    add_arg(
        "--wall-clock",
        action="store_true",
        help="time messages by when they are processed",
    )
    add_arg(
        "--every",
        type=_duration_text,
        default="0 seconds",
        help="time between micro-batches",
    )
    add_arg(
        "--catch-up",
        action="store_true",
        help="stop after the messages that are there now",
    )

    subparsers.add_parser(
        "plans", help="List the ready-made plans and what each returns."
    )

    add_arg = add_command("report", _report)
    add_arg(
        "plan", choices=PLANS, metavar="PLAN", help="one of those that 'plans' lists"
    )
    add_arg("--data-dir", **folder_kwargs)
    add_arg(
        "--output",
        metavar="FOLDER",
        help="write Parquet here instead of showing a few rows",
    )
    add_arg(
        "--as-of",
        type=date.fromisoformat,
        help="for models: learn from the days before this",
    )
    return parser


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the sales summary, the price log and the products table from export files."""
    batch.run_order_job(
        spark, _load_settings(args), args.orders_source_file, args.products_source_file
    )


def _price_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the log of price rises and falls from order export files."""
    batch.run_price_log_job(spark, _load_settings(args), args.orders_source_file)


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a dataset's export files to a typed table."""
    batch.run_conversion_job(
        spark, _load_settings(args), args.dataset, args.source_file
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split order export files into usable orders and quarantined lines."""
    lines = read_lines(spark, args.orders_source_file)
    batch.run_validation_job(
        lines, FileTarget(args.accepted), FileTarget(args.quarantine)
    )


def _load_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add order files to the stored history, sales summary, price log and statuses."""
    source = batch.build_file_source(
        _load_settings(args), "orders", args.orders_source_file
    )
    incremental.OrderStore(spark, args.store).load_orders(source.read(spark))


def _load_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a product export into the stored catalog and show what changed."""
    source = batch.build_file_source(
        _load_settings(args), "products", args.products_source_file
    )
    merged = incremental.OrderStore(spark, args.store).catalog.load(source.read(spark))
    merged.groupBy("outcome").count().show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the current rows of a stored table as plain Parquet, for other tools to read."""
    _require_table_exists(spark, args.store)
    table = getattr(incremental.OrderStore(spark, args.store), args.table)
    FileTarget(args.output).replace(table.read())


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet table of orders to a topic, to backfill its consumers."""
    args.topic.publish(
        encode_orders(
            FileSource(args.orders_table, ORDER_SCHEMA, "parquet").read(spark)
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream job until it is stopped; it resumes from its checkpoint."""
    if not (args.checkpoint or args.export):
        raise SettingsError(f"{args.job} needs --checkpoint")
    source = args.source or open_topic(_DEFAULT_SOURCES.get(args.job, ORDERS_TOPIC))
    options = {"output": args.output or _DEFAULT_OUTPUTS.get(args.job)}
    if args.catalog:
        options["catalog"] = partial(
            FileSource([args.catalog], PRODUCT_SCHEMA, "parquet").read, spark
        )
    if args.products:
        options["products"] = args.products.stream(spark)
    if args.windows:
        options["windows"] = Windows(*args.windows)
    if args.skip_unreadable:
        options["skip_unreadable"] = True
    make_job = _bind_options(STREAM_JOBS[args.job], options, positional=1)
    messages = source.stream(spark)
    job = make_job(
        activity.with_processing_time(messages) if args.wall_clock else messages
    )
    if args.export:
        _require_table_exists(spark, options["output"])
        FileTarget(args.export).replace(job.result())
    elif args.catch_up:
        job.catch_up(args.checkpoint)
    else:
        job.run(args.checkpoint, args.every)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made plan over the tables of a data folder."""
    plan = PLANS[args.plan]
    plan_writes_output = "output" in inspect.signature(plan).parameters
    options = {
        "as_of": args.as_of,
        "output": args.output if plan_writes_output else None,
    }
    result = _bind_options(plan, options, positional=2)(spark, args.data_dir)
    if not args.output:
        result.show()
    elif not plan_writes_output:
        FileTarget(args.output).replace(result)


def _load_settings(args: argparse.Namespace) -> Settings:
    common = (
        read_file_layer(args.common_config)
        if args.common_config
        else read_packaged_layer("common")
    )
    return Settings.layered(common, read_file_layer(args.config) if args.config else {})


def _get_shuffle_input_paths(args: argparse.Namespace) -> list[str]:
    arg_values = vars(args)
    files = arg_values.get("orders_source_file", []) + arg_values.get(
        "products_source_file", []
    )
    return files + [
        arg_values[key] for key in ("store", "data_dir") if key in arg_values
    ]


def _require_table_exists(spark: SparkSession, path: str) -> None:
    """Reject a missing or empty folder, so a typo cannot overwrite an export with an empty table."""
    if isinstance(open_topic(path), FolderTopic) and not Folder(spark, path).find("*"):
        raise SettingsError(f"nothing is stored in '{path}'")


def _duration_text(text: str) -> str:
    try:
        parse_duration(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _bind_options(function: Callable, options: dict, positional: int) -> Callable:
    """Validate non-None options against the parameters after the first ``positional`` and bind them."""
    provided = {name: value for name, value in options.items() if value is not None}
    parameters = list(inspect.signature(function).parameters.values())[positional:]
    if unknown := provided.keys() - {parameter.name for parameter in parameters}:
        raise SettingsError(
            f"{function.__name__} takes no --{min(unknown).replace('_', '-')}"
        )
    for parameter in parameters:
        if parameter.default is parameter.empty and parameter.name not in provided:
            raise SettingsError(f"{function.__name__} needs --{parameter.name}")
    return partial(function, **provided)
