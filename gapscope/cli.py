"""Command-line interface: ``python -m gapscope JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from gapscope.plans import (
    anomalies,
    availability,
    classification,
    clustering,
    experiments,
    features,
    forecasting,
    ingestion,
    model_selection,
    run_logs,
    sampling,
    scoring,
    segment_quality,
)
from gapscope.session import build_session
from gapscope.sources.storage import Folder
from gapscope.streaming import monitoring

_JOB_MODULES = (
    availability,
    experiments,
    ingestion,
    features,
    sampling,
    clustering,
    segment_quality,
    anomalies,
    classification,
    model_selection,
    forecasting,
    scoring,
    run_logs,
    monitoring,
)

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_JOB_MODULES)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    description: str = "Stock availability analytics on Spark.",
) -> None:
    """Run a job and show its first rows. Write its output to the ``result`` table unless the job already saved it."""
    options = vars(_build_parser(jobs, description).parse_args(argv))
    job = jobs[options.pop("job")]
    data_dir = options.pop("input")
    store = Folder(build_session(options.pop("master")), options.pop("output"))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = store.path
    result_df = job(store.spark, data_dir, **options)
    if not ("output_dir" in options and store.holds(result_df)):
        result_df = store.write_table("result", result_df)
    result_df.show()


def _build_parser(
    jobs: Mapping[str, Job], cli_description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gapscope", description=cli_description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for everything that the job writes"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.name != "output_dir":
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=str if isinstance(param.default, str) else json.loads,
                    default=param.default,
                    help=f"numbers and lists are given as JSON; default: {json.dumps(param.default, default=list)}",
                )
    return parser
