"""Command-line interface. Results are printed as JSON Lines or written to the ``--result`` directory."""

import argparse
import inspect
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from payloom import commands
from payloom.catalogue import get_named_queries, get_public_functions
from payloom.operators.integrity import IntegrityError
from payloom.plans.adhoc.sql import QueryError
from payloom.runtime.session import SPARK_ERRORS, build_session, error_text
from payloom.sources.json_lines import as_json_text, write_counted_json
from payloom.sources.store import StoreError

logger = logging.getLogger(__name__)

# Help text for parameters shared across commands. The rest are documented in each command's docstring.
_PARAMETER_HELP = {
    "data_dir": "a data folder; a store will do for jobs that read only the pay tables",
    "export_dir": "a folder with the CSV files of each table",
    "store_dir": "the store to work on; where it is optional, the default is a trial store",
    "output_dir": "a new folder for JSON output; where it is optional, the default is in the shared folder",
    "interval": "keep running, with a batch this often, such as '1 minute'",
    "params": "values for the ? marks, each read as JSON or else as text",
}


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> int:
    """Run one of ``jobs`` (the pay jobs by default). Return exit code 0 on success, or 1 on rejection or failure."""
    options = vars(
        _build_parser(
            jobs or get_public_functions(commands) | get_named_queries()
        ).parse_args(argv)
    )
    command = options.pop("command")
    result_dir = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("payloom").setLevel(logging.INFO)
    spark = build_session()
    start_time = time.perf_counter()
    try:
        row_count = _write_or_print_rows(command(spark, **options), result_dir)
    except (IntegrityError, QueryError, StoreError, ValueError, *SPARK_ERRORS) as error:
        print(f"error: {error_text(error)}", file=sys.stderr)
        return 1
    logger.info(
        "Finished: row_count=%d, seconds=%.2f",
        row_count,
        time.perf_counter() - start_time,
    )
    return 0


def _write_or_print_rows(df: DataFrame, result_dir: str | None) -> int:
    """Write the rows to ``result_dir``, or print them one partition at a time, and return the row count."""
    if result_dir:
        return write_counted_json(df, result_dir)
    row_count = 0
    for row in as_json_text(df).toLocalIterator():
        print(row.row_json)
        row_count += 1
    return row_count


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in jobs.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, function)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    """Add the function's required parameters as positional arguments and the rest as options."""
    parser.set_defaults(command=function)
    parser.add_argument(
        "--result", help="write the result to this new folder instead of printing it"
    )
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        help_text = _PARAMETER_HELP.get(parameter.name)
        if default is parameter.empty:
            parser.add_argument(parameter.name, help=help_text)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                nargs="*",
                type=_parse_json_or_text,
                default=default,
                help=help_text,
            )
        else:
            arg_type = type(default) if isinstance(default, int | float) else str
            parser.add_argument(
                flag,
                type=arg_type,
                default=default,
                help=help_text or "default: %(default)s",
            )


def _parse_json_or_text(argument: str) -> object:
    """Parse as JSON, falling back to the raw string: ``12`` is a number, ``null`` is None and ``"12"`` is a string."""
    try:
        return json.loads(argument)
    except json.JSONDecodeError:
        return argument
