"""Command-line interface. See `python -m regatlas --help`."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from regatlas import __version__
from regatlas.analysis.conformance import check_conformance
from regatlas.jobs.audit import audit_export
from regatlas.jobs.catalog import FieldCatalog
from regatlas.jobs.convert import (
    ConversionError,
    IncrementalConverter,
    convert_folders_strict,
    convert_workbooks,
)
from regatlas.jobs.export import ResumableExport, export_components
from regatlas.jobs.ingest import ingest_workbooks
from regatlas.jobs.validate import validate_workbooks
from regatlas.plans import all_queries
from regatlas.session import build_session
from regatlas.sources.store import ADDRESS_SHEET, VENDOR_SHEET, Store
from regatlas.sources.workbooks import load_workbook_files, with_default_sheet_names
from regatlas.storage.tables import Table

_FILES_HELP = (
    "an .xlsx or .xlsm file, a folder of them, or a .parquet table of workbook files"
)
_STORE_HELP = "a folder of loaded workbook tables, such as the output of `ingest`"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a strict conversion fails or an audit finds differences."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except ConversionError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert workbook files to IP-XACT documents in OUTPUT/xml."""
    _print_value_counts(
        convert_workbooks(
            spark, _load_input_files(spark, args), args.output, on_error=args.on_error
        ),
        "status",
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert only the files that earlier runs on OUTPUT haven't seen."""
    converter = IncrementalConverter(spark, args.output)
    previous_documents = converter.documents()
    converter.update(_load_input_files(spark, args))
    _print_value_counts(converter.changes_since(previous_documents), "action")


def _release(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert each project folder all or not at all."""
    folder_results = convert_folders_strict(_load_input_files(spark, args), args.output)
    _print_value_counts(folder_results, "exit_status")
    return int(not folder_results.where("exit_status > 0").isEmpty())


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load workbook files into tables."""
    store = ingest_workbooks(_load_input_files(spark, args), args.output)
    _print_value_counts(
        store.workbooks.selectExpr("read_error IS NULL AS readable"), "readable"
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the faults of loaded workbooks."""
    _print_value_counts(
        validate_workbooks(Store.read(spark, args.input), args.output), "accepted"
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write loaded workbooks as IP-XACT documents to OUTPUT/xml."""
    store = Store.read(spark, args.input)
    if args.resume:
        ResumableExport(store, args.output).run()
    else:
        _print_value_counts(export_components(store, args.output), "status")


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Read back what `export` wrote to OUTPUT, and compare it with the loaded workbooks."""
    audit_export(Store.read(spark, args.input), args.output)
    differences = Table(spark, f"{args.output}/differences").read()
    _print_value_counts(differences, "kind")
    return int(not differences.isEmpty())


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the field catalog in OUTPUT up to date with loaded workbooks."""
    catalog = FieldCatalog(spark, args.output)
    catalog.merge(Store.read(spark, args.input))
    _print_value_counts(catalog.status(), "freshness")


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a folder of IP-XACT documents against the standard."""
    _print_value_counts(
        check_conformance(spark, args.input, args.output).fillna(
            {"rule": "none broken"}
        ),
        "rule",
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and write its rows to OUTPUT, a new Parquet folder."""
    all_queries()[args.name](spark, args.input).write.parquet(args.output)


def _load_input_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return with_default_sheet_names(
        load_workbook_files(spark, args.input), args.vendor_sheet, args.address_sheet
    )


def _print_value_counts(df: DataFrame, column: str) -> None:
    """Print the row count for each value of a low-cardinality column."""
    for value, count in sorted(df.groupBy(column).count().collect()):
        print(f"{column} {value}: {count}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="regatlas", description="Process hardware register maps on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler is _query:
            subparser.add_argument(
                "name",
                metavar="NAME",
                choices=all_queries(),
                help="one of: %(choices)s",
            )
        subparser.add_argument("input", metavar="INPUT", help=input_help)
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a folder that all executors can reach"
        )
        if input_help == _FILES_HELP:
            for sheet_type, default in (
                ("vendor", VENDOR_SHEET),
                ("address", ADDRESS_SHEET),
            ):
                help_text = f"the {sheet_type} sheet of files that don't name their own (default: {default})"
                subparser.add_argument(
                    f"--{sheet_type}-sheet",
                    default=default,
                    metavar="NAME",
                    help=help_text,
                )
        return subparser

    convert_parser = add_command("convert", _convert, _FILES_HELP)
    convert_parser.add_argument(
        "--on-error",
        choices=("skip", "fail"),
        default="skip",
        help="what a faulty workbook does",
    )
    add_command("update", _update, _FILES_HELP)
    add_command("release", _release, _FILES_HELP)
    add_command("ingest", _ingest, _FILES_HELP)
    add_command("validate", _validate, _STORE_HELP)
    export_parser = add_command("export", _export, _STORE_HELP)
    export_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep progress, and carry on where such a run stopped",
    )
    add_command("audit", _audit, _STORE_HELP)
    add_command("catalog", _catalog, _STORE_HELP)
    add_command("check", _check, "a folder of XML documents")
    add_command("query", _query, _STORE_HELP)
    return parser
