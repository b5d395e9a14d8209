"""Command-line interface for running jobs."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import get_args, get_origin

from flightmart.jobs import Job, discover_jobs
from flightmart.session import build_session

FOLDER_HELP = {
    "source": "the folder of input tables",
    "target": "the folder to publish to; without it the job is a trial run",
}


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Parse ``argv``, run the selected job, and write or show its result."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flightmart").setLevel(logging.INFO)
    job = options.pop("jobs")[options.pop("job")]
    output = options.pop("output")
    result = job(build_session(options.pop("master")), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(100, truncate=False)


def build_parser(
    jobs: Mapping[str, Job] | None = None, program: str = "flightmart"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter.

    ``jobs`` defaults to the warehouse jobs.
    """
    jobs = discover_jobs() if jobs is None else jobs
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of tables."
    )
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        command.add_argument(
            "--output", help="a new folder for the result; without it, show it"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    if parameter.name in FOLDER_HELP:
        return {
            "required": parameter.name == "source",
            "help": FOLDER_HELP[parameter.name],
        }
    type_hint = parameter.annotation
    if type_hint is bool:
        return {"action": "store_true"}
    value_type, *_ = get_args(type_hint) or (type_hint,)
    return {
        "type": value_type,
        "nargs": {Sequence: "+", tuple: len(get_args(type_hint))}.get(
            get_origin(type_hint)
        ),
        "default": parameter.default,
        "help": "default: %(default)s",
    }
