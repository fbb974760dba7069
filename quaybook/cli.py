"""Run a job from the command line, for example ``python -m quaybook job_profit --source /data/freight``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quaybook.functions.keys import natural_order
from quaybook.jobs import JOBS
from quaybook.session import build_session
from quaybook.sources.flat import from_flat_catalog, from_flat_folder
from quaybook.sources.formats import CSV, PARQUET, create_writer
from quaybook.sources.indexed import IndexedTables
from quaybook.sources.ledger_store import LedgerStore
from quaybook.sources.schemas import KEY, TEXT
from quaybook.sources.scratch import SHARED_FOLDER_SETTING
from quaybook.sources.shipment_store import ShipmentStore
from quaybook.sources.tables import Tables

NESTED, FLAT = "nested", "flat"
STORES = {"shipment-store": ShipmentStore, "ledger-store": LedgerStore}


def _parse_option(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` option, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="quaybook",
        description="Run a freight accounting job on Spark.",
        epilog=f"jobs:\n{job_summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder that holds one <table>.parquet per source table"
    )
    source_group.add_argument(
        "--database", help="catalog database that holds the source tables"
    )
    parser.add_argument(
        "--layout",
        choices=(NESTED, FLAT, *STORES),
        default=NESTED,
        help="how the source is laid out",
    )
    parser.add_argument(
        "--indexes",
        help="folder of the source's stored lookups, which lookup_index_entries writes",
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    parser.add_argument(
        "--text-order",
        action="store_true",
        help="rank GUID keys as text, not as SQL Server does",
    )
    parser.add_argument(
        "--shared-folder",
        help=f"folder for intermediate results, if {SHARED_FOLDER_SETTING} is unset",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    parser.add_argument("--format", choices=(PARQUET, CSV), default=PARQUET)
    return parser


def _open_nested_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Open the nested-layout tables, inferring the key type (integer or GUID) from the ``ref_code`` schema."""
    if args.source:
        ref_code_df = spark.read.parquet(f"{args.source}/ref_code.parquet")
        opener = Tables.from_folder
    else:
        ref_code_df = spark.table(f"{args.database}.ref_code")
        opener = Tables.from_catalog
    key_type = TEXT if ref_code_df.select("ref_pk").schema[0].dataType == TEXT else KEY
    return opener(spark, args.source or args.database, key_type=key_type)


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.layout in STORES:
        tables = STORES[args.layout](spark, args.source)
    elif args.layout == FLAT:
        tables = (from_flat_folder if args.source else from_flat_catalog)(
            spark, args.source or args.database
        )
    else:
        tables = _open_nested_tables(spark, args)
    tables = tables.reopened(natural_order) if args.text_order else tables
    return IndexedTables(tables, args.indexes) if args.indexes else tables


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected job, and write or show its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], dict(args.set)
    supported_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := options.keys() - supported_options:
        parser.error(
            f"{args.job} has no option {min(unknown_options)}; it takes: {', '.join(supported_options) or 'none'}"
        )
    if args.layout in STORES and not args.source:
        parser.error("a store is a folder; name it with --source")
    if args.indexes and not (args.source and args.layout == NESTED):
        parser.error("--indexes needs a --source folder in the nested layout")

    spark = build_session(
        settings=args.shared_folder and {SHARED_FOLDER_SETTING: args.shared_folder}
    )
    result_df = job(spark, _open_source(spark, args), **options)
    if args.output:
        create_writer(result_df, args.format).save(args.output)
    else:
        result_df.show()
