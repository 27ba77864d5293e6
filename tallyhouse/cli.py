"""Command-line interface: ``python -m tallyhouse JOB DATA_DIR [--out-dir DIR] [options]``.

Every job is a subcommand, and its keyword arguments are that subcommand's options. Nullable options
accept the literal ``none``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame

from tallyhouse.errors import TallyhouseError
from tallyhouse.plans.registry import JOBS, Job
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job_name, save_to, file_format, num_rows = map(
        options.pop, ["job", "save_to", "format", "show"]
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        _output_result(
            JOBS[job_name](build_session(), **options), save_to, file_format, num_rows
        )
    except TallyhouseError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(
    df: DataFrame, save_to: str | None, file_format: str, num_rows: int
) -> None:
    if save_to is None:
        df.show(num_rows, truncate=60)
    else:
        df.write.format(file_format).option("header", True).save(save_to)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Sales, stock and catalog jobs for a retail chain.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder of the input tables")
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        if name == "out_dir":
            parser.add_argument(
                flag, required=True, help="warehouse folder to publish to"
            )
        elif (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.default is parameter.empty
        ):
            parser.add_argument(
                flag, required=True, **_argparse_kwargs(type_hints[name])
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            parser.add_argument(
                flag, **default_kwargs, **_argparse_kwargs(type_hints[name])
            )
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--save-to", metavar="DIR", help="write all rows to this new folder"
    )
    result_group.add_argument(
        "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
    )
    result_group.add_argument(
        "--show", type=int, default=20, metavar="N", help="otherwise print N rows"
    )


def _argparse_kwargs(type_hint: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for parsing a value of the given type."""
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if origin in (types.UnionType, typing.Union):
        return {"type": _make_optional_parser(_argparse_kwargs(type_args[0])["type"])}
    if origin is Sequence:
        return {**_argparse_kwargs(type_args[0]), "nargs": "*"}
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    parsers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Decimal: _parse_decimal,
    }
    return {"type": parsers.get(type_hint, type_hint)}


def _make_optional_parser(parse: Callable[[str], object]) -> Callable[[str], object]:
    def option(text: str) -> object:
        return None if text == "none" else parse(text)

    return option


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None
