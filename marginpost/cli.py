"""Build and release the monthly pricing reports, load uploads, or run a predefined query."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from marginpost.folders import Folder
from marginpost.operators.directory import (
    MANAGER,
    MANAGER_BY_ADDRESS,
    SALES_REP,
    Role,
    parse_slice,
)
from marginpost.plans import monthly_run
from marginpost.plans.intake import store_intake
from marginpost.plans.release import held_table, release_outbox
from marginpost.queries.catalog import QUERIES
from marginpost.schema import SchemaError
from marginpost.session import build_session
from marginpost.settings import RunSettings, Wording
from marginpost.sinks.outbox import RunKey, manifest_table, outbox_table
from marginpost.sinks.tables import Table
from marginpost.sources.csv_exports import read_csv_lines, read_csv_exports
from marginpost.sources.extracts import read_extract
from marginpost.sources.grid import Intake
from marginpost.sources.workbooks import read_workbooks, read_workbook_files

logger = logging.getLogger("marginpost")

_ROLES = {
    "managers": MANAGER,
    "managers-by-address": MANAGER_BY_ADDRESS,
    "reps": SALES_REP,
}
_UPLOAD_FORMATS = ["xlsx", "csv"]


class CommandError(Exception):
    """Raised when the arguments parse successfully but the command fails."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (CommandError, SchemaError, OSError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    return 0


def _run(arguments: Namespace) -> None:
    """Build workbooks and queue messages. Nothing is sent."""
    spark = build_session()
    output = Folder(spark, arguments.output)
    role = _ROLES[arguments.recipients]
    defaults = {"run_date": date.today(), "wording": Wording(title=arguments.title)}
    settings = RunSettings(**defaults | _get_setting_overrides(arguments))
    exclusions = (
        spark.read.parquet(arguments.exclusions) if arguments.exclusions else None
    )
    if arguments.format in _UPLOAD_FORMATS:
        ingest_result = _read_uploads(spark, arguments, role)
        ingest_dir = output / "dry_run_uploads" if arguments.dry_run else output
        extract = monthly_run.accept_uploads(ingest_result, ingest_dir, settings, role)
    else:
        extract = read_extract(
            spark, arguments.input, arguments.format, arguments.order_column
        )

    if arguments.resume:
        send_log = spark.read.parquet(arguments.resume)
        recipients = monthly_run.resume_run(
            extract, send_log, output, settings, role, exclusions
        )
    elif arguments.dry_run:
        recipients = monthly_run.record_manifest(
            extract, output, settings, role, exclusions
        )
    else:
        monthly_run.run_reports(extract, output, settings, role, exclusions)
        recipients = RunKey.of(spark, settings, role).read(manifest_table(output))
    if recipients.isEmpty():
        raise CommandError(
            "The run found no recipients; check --input, --rvp and --wave"
        )
    recipients.groupBy("action" if arguments.resume else "status").count().show()
    if not arguments.dry_run:
        manifest = RunKey.of(spark, settings, role).read(manifest_table(output))
        if failed_count := manifest.filter("status = 'failed'").count():
            raise CommandError(
                f"{failed_count} workbooks could not be written; the manifest says why"
            )


def _release(arguments: Namespace) -> None:
    """Validate the queued messages' attachments and release valid messages to the relay."""
    output = Folder(build_session(), arguments.output)
    release_outbox(outbox_table(output).read(), output).groupBy("status").count().show()
    if held_count := held_table(output).read().count():
        raise CommandError(
            f"{held_count} messages are held; {held_table(output).folder.path} says why"
        )


def _load(arguments: Namespace) -> None:
    """Load uploaded files into a typed table, quarantining invalid files."""
    spark = build_session()
    ingest_result = _read_uploads(spark, arguments, _ROLES[arguments.recipients])
    logger.info(
        "%d lines stored",
        store_intake(ingest_result, Folder(spark, arguments.output)).count(),
    )


def _query(arguments: Namespace) -> None:
    """Run a predefined query."""
    query = QUERIES[arguments.name]
    options = _get_setting_overrides(arguments)
    parameters = inspect.signature(query).parameters
    if "settings" in parameters:
        options = {"settings": replace(parameters["settings"].default, **options)}
    if unknown := options.keys() - parameters.keys():
        raise CommandError(f"{arguments.name} takes no {', '.join(sorted(unknown))}")
    if "output_dir" in parameters:
        options["output_dir"] = arguments.output

    spark = build_session()
    result = query(spark, arguments.data, **options)
    if arguments.output:
        result = Table(
            Folder(spark, arguments.output) / "results" / arguments.name
        ).write(result)
    result.show()


def _list(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query)}")


def _read_uploads(spark: SparkSession, arguments: Namespace, role: Role) -> Intake:
    source = arguments.input
    extra_headers = arguments.extra_header
    if arguments.format == "xlsx":
        return read_workbooks(read_workbook_files(spark, source), role, extra_headers)
    return read_csv_exports(read_csv_lines(spark, source), role, extra_headers)


def _get_setting_overrides(arguments: Namespace) -> dict[str, Any]:
    values = {
        field.name: getattr(arguments, field.name, None)
        for field in fields(RunSettings)
    }
    return {name: value for name, value in values.items() if value is not None}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="marginpost", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (_run, _release, _load, _query, _list):
        name = command.__name__.lstrip("_")
        commands[name] = subparsers.add_parser(name, help=command.__doc__)
        commands[name].set_defaults(command=command)

    run = commands["run"]
    _add_input_options(run, ["parquet", "orc", "table", *_UPLOAD_FORMATS])
    _add_setting_options(run, required=True)
    run.add_argument(
        "--order-column", help="the column that orders a table's rows, if not row_id"
    )
    run.add_argument(
        "--title", default=Wording.title, help="the report's name in subjects"
    )
    run.add_argument(
        "--wave", type=_wave, metavar="START:STOP", help="a range of the directory"
    )
    run.add_argument("--exclusions", help="a Parquet table of list_name and entry_text")
    mode = run.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run", action="store_true", help="write only a manifest, set apart"
    )
    mode.add_argument(
        "--resume", metavar="SEND_LOG", help="skip those this log shows as reached"
    )

    commands["release"].add_argument(
        "--output", required=True, help="the folder of the runs"
    )
    _add_input_options(commands["load"], _UPLOAD_FORMATS)

    query = commands["query"]
    query.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument(
        "--output", help="a folder for the result and whatever the query stores"
    )
    _add_setting_options(query, required=False)
    return parser


def _add_input_options(parser: ArgumentParser, formats: Sequence[str]) -> None:
    add = parser.add_argument
    add("--input", required=True, help="a file, a folder or a table's name")
    add("--format", default=formats[0], choices=formats)
    add(
        "--extra-header",
        action="append",
        help="keep only the undeclared columns named so",
    )
    add("--recipients", default="managers", choices=list(_ROLES))
    add("--output", required=True, help="the folder to write to")


def _add_setting_options(parser: ArgumentParser, required: bool) -> None:
    add = parser.add_argument
    add(
        "--run-date",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="names the period",
    )
    add("--sender", required=required, help="the From address")
    add(
        "--dashboard-url", required=required, help="the link at the end of each message"
    )
    add("--rvp", help="use only this regional vice president's lines")
    add("--test-address", help="address every message to this mailbox")


def _wave(text: str) -> slice:
    try:
        return parse_slice(text)
    except ValueError:
        raise ArgumentTypeError("expected a range such as 0:10 or 10:") from None
