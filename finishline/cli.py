"""Command-line interface: ``finishline JOB INPUT``. Job keyword arguments become CLI options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from finishline.errors import FinishlineError
from finishline.models.settings import TrainingSettings
from finishline.plans import (
    enrolments,
    events,
    modelling,
    outlook,
    preparation,
    quality,
    reports,
    sampling,
    scorecard,
    study,
)
from finishline.runtime import (
    default_settings,
    get_local_mode_settings,
    create_session_builder,
)
from finishline.sources.tables import write_table
from finishline.streaming import events as live_events
from finishline.streaming import ingest, refresh, scoring, updates

_DESCRIPTIVE = (preparation, quality, reports, events, enrolments)
_PREDICTIVE = (sampling, modelling, scorecard, outlook)
_STREAMING = (ingest, live_events, updates, scoring, refresh)
_MODULES = (study, *_DESCRIPTIVE, *_PREDICTIVE, *_STREAMING)

_HELP = {
    "data_dir": "folder with the input tables, each as NAME.parquet",
    "csv_path": "CSV file, folder or pattern",
    "output_dir": "folder for what the job stores (default: a new one in spark.checkpoint.dir)",
    "model_dir": "folder with a saved model",
    "by_header": "find the columns by the header's names instead of by position",
    "strict_header": "stop if a header differs from the export's columns",
    "buckets": "key buckets of the stored table, fixed by the first run (default: %(default)s)",
    "runs": 'JSON such as {"plain": {}, "sparse": {"strength": 0.1, "l1_share": 0.5}}',
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take a session and an input path and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> int:
    """Run a job from ``modules``, show and optionally save its result, and return the exit code."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    name, num_rows, save_to = (options.pop(key) for key in ("job", "rows", "save_to"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("finishline").setLevel(logging.INFO)

    spark = create_session_builder(f"finishline {name}").getOrCreate()
    try:
        with default_settings(spark, get_local_mode_settings(spark)):
            result = jobs[name](spark, **_collect_settings(options))
            if save_to:
                result = write_table(result, save_to, name)
            result.show(num_rows, truncate=40)
    except (FinishlineError, AnalysisException) as error:
        print(f"finishline {name}: {error}", file=sys.stderr)
        return 1
    return 0


def _is_job(signature: inspect.Signature) -> bool:
    takes_input = list(signature.parameters)[:2] in (
        ["spark", "data_dir"],
        ["spark", "csv_path"],
    )
    return takes_input and signature.return_annotation is DataFrame


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "finishline", description="Course-completion analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        _, path_param, *option_params = inspect.signature(job).parameters.values()
        command.add_argument(path_param.name, help=_HELP[path_param.name])
        for param in option_params:
            _add_option(command, param.name, param.default)
        command.add_argument(
            "--rows", type=int, default=20, help="rows of the result to show"
        )
        command.add_argument(
            "--save-to", help="folder in which to store the result as JOB.parquet"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = _HELP.get(name, "default: %(default)s")
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true", help=help_text)
    elif isinstance(default, (int, float, str)):
        parser.add_argument(flag, type=type(default), default=default, help=help_text)
    elif isinstance(default, TrainingSettings):
        for setting in asdict(default).items():
            _add_option(parser, *setting)
    elif name == "runs":
        parser.add_argument(flag, type=_runs, default=default, help=help_text)
    elif name.endswith("_dir"):
        parser.add_argument(flag, help=help_text)


def _collect_settings(options: dict) -> dict:
    """Group the flattened training options back into the job's ``settings`` argument."""
    names = asdict(TrainingSettings()).keys()
    if not names <= options.keys():
        return options
    job_kwargs = {name: value for name, value in options.items() if name not in names}
    return job_kwargs | {
        "settings": TrainingSettings(**{name: options[name] for name in names})
    }


def _runs(text: str) -> dict[str, TrainingSettings]:
    return {
        name: TrainingSettings(**params)
        for name, params in dict(json.loads(text)).items()
    }
