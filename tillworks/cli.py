"""Command-line interface with one subcommand per job. Run it with ``python -m tillworks``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tillworks.catalog import discover_queries
from tillworks.plans.listing_files import clean_csv, profile_csv
from tillworks.plans.loading import load_batches, load_rows, summarize_rejections
from tillworks.plans.order_merge import OrderTable
from tillworks.plans.order_summary import SALES_BY_MONTH
from tillworks.plans.product_merge import ProductTable
from tillworks.plans.publishing import describe_reports, publish_reports
from tillworks.plans.sales_fact import rebuild_month, write_sales_fact
from tillworks.plans.shop_run import run_shop_pipeline
from tillworks.plans.status_history import StatusHistory
from tillworks.plans.validation import validate_shop
from tillworks.reports.standard import ReportParameters
from tillworks.schema import SHOP_TABLES
from tillworks.session import build_session
from tillworks.sources.csv_files import read_csv
from tillworks.sources.database import create_database, open_database
from tillworks.sources.tables import Tables, read_incoming, read_shop, read_table
from tillworks.streaming.runner import StreamOptions

MAX_DISPLAY_ROWS = 40

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.name == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    return (
        args.run(
            SparkSession.getActiveSession() or build_session(f"tillworks {args.name}"),
            args,
        )
        or 0
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory."""
    result_df = discover_queries()[args.query](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _preview_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of CSV files in file order."""
    read_csv(spark, args.source).head(args.rows).show(args.rows, truncate=60)


def _profile_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the inferred types and the missing values of CSV files."""
    _show(profile_csv(spark, args.source).orderBy("position"))


def _clean_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Impute missing values in listing CSV files, deduplicate, add total_amount and export the result."""
    result = clean_csv(spark, args.source, args.output)
    print(result.report())
    print(
        f"exported to {result.export_path}; {result.quarantine.count()} malformed records were quarantined"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load insert batches into a shop database, creating it if it does not exist."""
    incoming = read_incoming(spark, args.data_dir, args.tables)
    database = create_database(spark, args.database, args.location)
    if args.by_row:
        row_outcomes_df = load_rows(database, incoming, args.load_name, args.collation)
        _show(
            row_outcomes_df.groupBy("table_name", "outcome")
            .count()
            .orderBy("table_name", "outcome")
        )
    else:
        batch_outcomes_df = load_batches(
            database, incoming, args.load_name, args.collation
        )
        agg_exprs = count("*").alias("batches"), F.sum("row_count").alias("rows")
        _show(
            batch_outcomes_df.groupBy("table_name", "accepted")
            .agg(*agg_exprs)
            .orderBy("table_name", "accepted")
        )
        _show(summarize_rejections(batch_outcomes_df).orderBy(desc("rows")))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the sixteen standard reports."""
    _show(
        describe_reports(
            publish_reports(
                _read_shop_tables(spark, args),
                args.output,
                _build_report_parameters(args),
            )
        )
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the validation suite. The exit status is 1 if a check fails."""
    validation = validate_shop(
        _read_shop_tables(spark, args), args.output, _build_report_parameters(args)
    )
    _show(validation.summary)
    return 0 if validation.passed else 1


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create and load a shop database, publish its reports and validate it."""
    incoming = read_incoming(spark, args.data_dir)
    summary_df = run_shop_pipeline(
        spark,
        incoming,
        args.database,
        args.location,
        args.output,
        _build_report_parameters(args),
        args.load_name,
    )
    summary_df.show(vertical=True)


def _merge_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge order updates into a copy of the orders table and update the monthly sales summary."""
    table = OrderTable(
        args.output, read_table(spark, args.data_dir, "shop_orders"), SALES_BY_MONTH
    )
    table.merge(read_table(spark, args.data_dir, "order_updates"))
    _show(SALES_BY_MONTH.read(spark, args.output).orderBy(desc("month")))


def _merge_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge incoming products into a copy of the products table."""
    table = ProductTable(args.output, read_table(spark, args.data_dir, "shop_products"))
    _show(
        table.merge(read_table(spark, args.data_dir, "incoming_products"))
        .groupBy("action")
        .count()
    )


def _status_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add order updates to the order status history."""
    StatusHistory(spark, args.output).add(
        read_table(spark, args.data_dir, "order_updates")
    )


def _sales_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the denormalized order line fact table partitioned by month, or rebuild one partition."""
    if args.month:
        rebuild_month(
            _read_shop_tables(spark, args),
            args.output,
            None if args.month == "undated" else args.month,
        )
    else:
        write_sales_fact(_read_shop_tables(spark, args), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on new files in a data directory's tables, resuming from its checkpoint."""
    _show(
        discover_queries()[args.job](
            spark, args.data_dir, args.output, options=StreamOptions(args.interval)
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Clean, load, check and report on shop data."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str,
        handler: Command,
        *argument_adders: Callable[[argparse.ArgumentParser], None],
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_argument in argument_adders:
            add_argument(command)
        return command

    query_parser = add_command(
        "query", _query, _add_query_argument, _add_data_dir_argument
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet, instead of showing its start",
    )
    preview_parser = add_command("preview-csv", _preview_csv, _add_csv_source_argument)
    preview_parser.add_argument(
        "--rows", type=int, default=5, help="how many (default: %(default)s)"
    )
    add_command("profile-csv", _profile_csv, _add_csv_source_argument)
    add_command("clean-csv", _clean_csv, _add_csv_source_argument, _add_output_argument)
    load_parser = add_command(
        "load", _load, _add_data_dir_argument, _add_load_target_arguments
    )
    load_parser.add_argument(
        "--by-row",
        action="store_true",
        help="quarantine bad rows instead of refusing their batches",
    )
    table_names = [spec.name for spec in SHOP_TABLES]
    load_parser.add_argument(
        "--tables",
        nargs="+",
        choices=table_names,
        help="load only these tables (default: all)",
    )
    load_parser.add_argument(
        "--collation",
        help="how unique text compares, such as UNICODE_CI_AI (default: exactly)",
    )
    add_command(
        "publish",
        _publish,
        _add_shop_source_arguments,
        _add_output_argument,
        _add_report_arguments,
    )
    add_command(
        "validate",
        _validate,
        _add_shop_source_arguments,
        _add_output_argument,
        _add_report_arguments,
    )
    add_command(
        "run",
        _run,
        _add_data_dir_argument,
        _add_load_target_arguments,
        _add_output_argument,
        _add_report_arguments,
    )
    add_command(
        "merge-orders", _merge_orders, _add_data_dir_argument, _add_output_argument
    )
    add_command(
        "merge-products", _merge_products, _add_data_dir_argument, _add_output_argument
    )
    add_command(
        "status-history", _status_history, _add_data_dir_argument, _add_output_argument
    )
    fact_parser = add_command(
        "sales-fact", _sales_fact, _add_shop_source_arguments, _add_output_argument
    )
    fact_parser.add_argument(
        "--month", help="the one month to rebuild, written like 2024-08, or 'undated'"
    )
    stream_parser = add_command(
        "stream",
        _stream,
        _add_stream_job_argument,
        _add_data_dir_argument,
        _add_output_argument,
    )
    stream_parser.add_argument(
        "--interval",
        help="keep looking for files this often, such as '1 minute', instead of ending",
    )
    return parser


def _add_query_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "query",
        choices=discover_queries(),
        metavar="query",
        help="one of the names that 'list' shows",
    )


def _add_stream_job_argument(command: argparse.ArgumentParser) -> None:
    jobs = [name for name in discover_queries() if name.startswith("stream_")]
    command.add_argument("job", choices=jobs, metavar="job", help="one of %(choices)s")


def _add_csv_source_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument("source", help="a CSV file with a header, or a folder of them")


def _add_data_dir_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "data_dir", help="a folder that holds each input table as <name>.parquet"
    )


def _add_output_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument("output", help="the folder that receives the results")


def _add_database_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--database",
        default="shop",
        help="the database's name in the catalog (default: shop)",
    )


def _add_load_target_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("location", help="the folder of the database")
    command.add_argument(
        "--load-name", help="a name for the load, instead of one made from its content"
    )
    _add_database_argument(command)


def _add_shop_source_arguments(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="a folder that holds each shop table as shop_<name>.parquet"
    )
    source_group.add_argument("--location", help="the folder of a loaded database")
    _add_database_argument(command)


def _add_report_arguments(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("report parameters")
    parsers = {date: date.fromisoformat, Decimal: _parse_amount, type(None): str}
    for field in dataclasses.fields(ReportParameters):
        field_type = type(field.default)
        option = "--" + field.name.replace("_", "-")
        group.add_argument(
            option,
            type=parsers.get(field_type, field_type),
            default=field.default,
            help="default: %(default)s",
        )


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not an amount: {text!r}") from None


def _build_report_parameters(args: argparse.Namespace) -> ReportParameters:
    return ReportParameters(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(ReportParameters)
        }
    )


def _read_shop_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.data_dir:
        return read_shop(spark, args.data_dir)
    return open_database(spark, args.database, args.location).tables()


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
