"""Command-line interface: ``python -m ledgermill <job> <data_dir> [options]``.

Each job's options are derived from its function signature. Pass lists, objects and ``null`` as JSON.
"""

import argparse
import dataclasses
import inspect
import json
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import Any

from ledgermill.jobs import JOBS
from ledgermill.session import build_session
from ledgermill.sources.files import FORMATS, write_text_files

_TYPE_PARSERS = {
    str: str,
    int: int,
    Decimal: Decimal,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
}


def _get_option_parser(annotation: Any) -> Callable[[str], Any]:
    """Return a function that parses an option string into the annotated type."""
    allowed_types = (
        typing.get_args(annotation)
        if isinstance(annotation, types.UnionType)
        else (annotation,)
    )
    target_type = allowed_types[0]

    def option_value(text: str) -> Any:
        if text == "null" and types.NoneType in allowed_types:
            return None
        if dataclasses.is_dataclass(target_type):
            return target_type(**json.loads(text))
        return _TYPE_PARSERS.get(target_type, json.loads)(text)

    return option_value


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        converter = _get_option_parser(parameter.annotation)
        if parameter.default is parameter.empty:
            subparser.add_argument(flag, type=converter, required=True)
        elif parameter.name == "as_of":
            now = (
                None
                if types.NoneType in typing.get_args(parameter.annotation)
                else datetime.now(UTC)
            )
            subparser.add_argument(
                flag, type=converter, default=now, help="the job's clock (default: now)"
            )
        else:
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermill", description="Run one job and show or save its report."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of tables, or a warehouse")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--output",
            help="a new folder for the report; without it the first rows are shown",
        )
        subparser.add_argument(
            "--output-format", choices=["parquet", *FORMATS], default="parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output, output_format = (
        options.pop(name) for name in ("job", "output", "output_format")
    )
    report = jobs[job_name](build_session(), **options)
    if output is None:
        report.show(truncate=40)
    elif output_format == "parquet":
        report.write.parquet(output)
    else:
        write_text_files(report, output, output_format)
