"""Command-line interface for running jobs by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from riskloom.boosting.params import BoostParams
from riskloom.plans import (
    derivation,
    evaluation,
    experiments,
    filings,
    gaps,
    ingestion,
    preparation,
    quality,
    scorecards,
    scoring,
    screening,
    splitting,
    stages,
    submissions,
    training,
)
from riskloom.session import build_session
from riskloom.sources.outputs import OutputPublisher
from riskloom.streaming import deliveries, ensemble, labels
from riskloom.streaming import filings as filing_streams

_JOB_MODULES = (
    *(
        ingestion,
        quality,
        preparation,
        filings,
        derivation,
        gaps,
        scorecards,
        screening,
        stages,
    ),
    *(splitting, training, experiments, scoring, evaluation, submissions),
    *(deliveries, filing_streams, labels, ensemble),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job modules that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:30} {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="riskloom",
        description="Run a job and publish its result as the table OUTPUT/results/JOB.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    parser.add_argument("input", metavar="INPUT", help="folder of input tables")
    parser.add_argument(
        "output", metavar="OUTPUT", help="folder for everything the job publishes"
    )
    parser.add_argument(
        "settings",
        nargs="*",
        type=_setting,
        metavar="NAME=VALUE",
        help="further arguments of the job, with values in JSON or plain text",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    settings = dict(args.settings)
    accepted_params = inspect.getfullargspec(job).args[2:]
    if inspect.getfullargspec(job).varkw:
        accepted_params += [field.name for field in fields(BoostParams)]
    if unknown_params := sorted(settings.keys() - set(accepted_params)):
        parser.error(f"{args.job} has no setting {', '.join(unknown_params)}")
    if "out_dir" in accepted_params:
        settings["out_dir"] = args.output
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session()
    table = OutputPublisher(spark, args.output).table(f"results/{args.job}")
    table.replace(job(spark, args.input, **settings)).read().show()
    print(f"Result: {table.folders()[0]}")
