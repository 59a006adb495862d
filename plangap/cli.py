"""Command-line interface: `python -m plangap JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from plangap.catalog import all_jobs, job_options
from plangap.session import build_session
from plangap.sources.versions import new_version
from plangap.sources.workspace import cleaning_up


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="plangap", description="Compare plans with actuals."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save", metavar="DIR", help="publish the result here as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--clean-up", action="store_true", help="remove staged tables after"
        )
        for option in job_options(job):
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_argparse_options(option.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("plangap").setLevel(logging.INFO)
    spark = build_session()
    data_dir = options.pop("data_dir")
    with cleaning_up(spark) if options.pop("clean_up") else nullcontext():
        result = job(spark, data_dir, **options)
        if output_dir:
            with new_version(spark, output_dir) as version_dir:
                result.write.parquet(version_dir)
        else:
            result.show(n_rows, truncate=False)


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to `add_argument` keyword arguments."""
    members = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    arg_types = [member for member in members if member is not NoneType]
    if get_origin(arg_types[0]) is Sequence:
        return {"nargs": "*", "type": _converter(get_args(arg_types[0])[0])}
    if arg_types == [int, str]:
        return {"type": lambda text: int(text) if text.isdecimal() else text}
    return {"type": _converter(arg_types[0])}


def _converter(kind: type) -> Callable[[str], Any]:
    return kind.fromisoformat if kind in (date, datetime) else kind
