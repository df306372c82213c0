"""Command-line interface: `python -m venueloom JOB SOURCE_DIR [options]`."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from venueloom.jobs import Job, all_jobs
from venueloom.plans.reading_order import sort_for_display
from venueloom.session import build_session


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Derive `add_argument` keyword arguments from a job parameter's type annotation."""
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(parameter.annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    value_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    return {
        "type": {date: date.fromisoformat, datetime: _parse_timestamp}.get(
            value_type, value_type
        ),
        "nargs": "+" if get_origin(parameter.annotation) in (Sequence, tuple) else None,
    }


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    now = datetime.now(UTC)
    current_time_defaults = {"today": now.date(), "now": now}
    subparser.add_argument("source_dir", help="folder of the input tables")
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        subparser.add_argument(
            "--output-dir", required=True, help="folder to write tables to"
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=current_time_defaults.get(name, parameter.default),
                help="default: %(default)s",
                **_get_argparse_kwargs(parameter),
            )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    subparser.add_argument(
        "--save", help="write the whole result to this new folder instead"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="venueloom")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, num_rows, save_path = (
        options.pop(key) for key in ("job", "show", "save")
    )
    result_df = sort_for_display(
        job_name, all_jobs()[job_name](build_session(), **options)
    )
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=40)
