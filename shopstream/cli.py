"""Command-line interface: `python -m shopstream COMMAND --option value ...`.

Each job and report is exposed as a subcommand, with options generated from its signature.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import NoneType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.commands import JOBS, REPORT_TABLES, REPORTS
from shopstream.session import build_session
from shopstream.sources import datasets

COMMANDS = JOBS | REPORTS

# These parameters take Python objects, so they are not exposed as CLI options.
_NOT_OFFERED = ("spark", "rules")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="shopstream", description="Fraud filtering and shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=datasets.LOCATION_HELP,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        signature = inspect.signature(function)
        for parameter in signature.parameters.values():
            if parameter.name not in _NOT_OFFERED:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argparse_kwargs(parameter),
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to",
                help="write the result to this new Parquet folder instead of showing it",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command, then display, save or await its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shopstream").setLevel(logging.INFO)
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    match _invoke_command(
        function, build_session(f"shopstream {function.__name__}"), options
    ):
        case DataFrame() as df if save_to:
            df.write.parquet(save_to)
        case DataFrame() as df:
            df.show(50, truncate=60)
        case StreamingQuery() as query:
            query.awaitTermination()
        case tuple() as counts:
            print(json.dumps(counts._asdict()))
        case list() as lines:
            print(*lines, sep="\n")


def _invoke_command(function: Callable, spark: SparkSession, options: dict) -> object:
    """Call a job with the Spark session, or a report with the tables loaded from the locations in `options`."""
    if function in JOBS.values():
        return function(spark, **options)
    table_params = options.keys() & REPORT_TABLES.keys()
    tables = {
        name: datasets.read_dataset(spark, options[name], REPORT_TABLES[name])
        for name in table_params
    }
    return function(**options | tables)


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Derive `add_argument` keyword arguments from a parameter's annotation and default."""
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.annotation is DataFrame:
        return {"required": True}
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    origin = typing.get_origin(parameter.annotation)
    type_args = typing.get_args(parameter.annotation)
    if origin is typing.Literal:
        return kwargs | {"choices": type_args}
    value_type = next(
        (type_arg for type_arg in type_args if type_arg is not NoneType),
        parameter.annotation,
    )
    return kwargs | {
        "type": _instant if value_type is datetime else value_type,
        "nargs": "*" if origin is Sequence else None,
    }


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
