"""Command-line interface: ``python -m signupsieve <job> --source <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from signupsieve.jobs import JOBS
from signupsieve.session import build_session
from signupsieve.settings import Settings
from signupsieve.sources.store import Store

Jobs = Mapping[str, Callable[..., DataFrame]]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def days(text: str) -> timedelta:
    """Parse a number of days into a ``timedelta``."""
    return timedelta(days=float(text))


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: object, default: object
) -> None:
    option = f"--{name.replace('_', '-')}"
    if hint is bool:
        parser.add_argument(option, action="store_true")
        return
    arg_type = next(iter(typing.get_args(hint)), hint)
    converter = {datetime: instant, timedelta: days}.get(arg_type) or getattr(
        arg_type, "from_text", arg_type
    )
    parser.add_argument(
        option,
        type=converter,
        nargs="+" if typing.get_origin(hint) is Sequence else None,
        default=default,
        metavar=converter.__name__.upper(),
        help="default: %(default)s",
    )


def _get_keyword_only_parameters(
    job: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build one subcommand per job, with options for its keyword-only parameters and settings."""
    parser = argparse.ArgumentParser(
        prog="signupsieve", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    setting_hints = typing.get_type_hints(Settings)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        hints = typing.get_type_hints(job)
        subparser = subparsers.add_parser(
            name, help=docstring.partition("\n")[0], description=docstring
        )
        subparser.add_argument(
            "--source", required=True, help="folder with the raw tables"
        )
        subparser.add_argument(
            "--output", help="store for the results; without it none are kept"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
        for parameter in _get_keyword_only_parameters(job):
            _add_option(
                subparser, parameter.name, hints[parameter.name], parameter.default
            )
        for setting in fields(Settings) if "settings" in hints else ():
            _add_option(
                subparser, setting.name, setting_hints[setting.name], setting.default
            )
    return parser


def run(
    spark: SparkSession, options: argparse.Namespace, jobs: Jobs = JOBS
) -> DataFrame:
    """Run the selected job.

    If ``--output`` is set and the job does not write its own output, publish the result under the
    job's name.
    """
    job, cli_args = jobs[options.job], vars(options)
    job_params = inspect.signature(job).parameters
    kwargs = {
        parameter.name: cli_args[parameter.name]
        for parameter in _get_keyword_only_parameters(job)
    }
    if "settings" in job_params:
        kwargs["settings"] = Settings(
            **{f.name: cli_args[f.name] for f in fields(Settings)}
        )
    if "output_dir" in job_params:
        return job(spark, options.source, output_dir=options.output, **kwargs)
    result = job(spark, options.source, **kwargs)
    return (
        Store(spark, options.output).publish(options.job, result)
        if options.output
        else result
    )


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job and print the first rows of its result."""
    options = build_parser(jobs).parse_args(argv)
    result = run(build_session(), options, jobs)
    if options.show:
        result.show(options.show, truncate=40)
