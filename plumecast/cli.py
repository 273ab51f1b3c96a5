"""The command line: `python -m plumecast`, or `spark-submit plumecast/__main__.py` on a cluster."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from plumecast import plans
from plumecast.plans.full_run import forecast_from, run, run_status
from plumecast.session import build_session
from plumecast.settings import RunSettings, Settings
from plumecast.storage import Folder, superseded

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """The public functions in `plans` that take a session and a data folder, by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "inputs"
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{plans.__name__}.{name}") for name in names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    """Keyword arguments from parsed JSON; an object stands for the settings class of its parameter."""
    parameters = inspect.signature(job).parameters
    if unknown := sorted(set(options) - set(list(parameters)[2:])):
        raise ValueError(f"{job.__name__} has no option {', '.join(unknown)}")

    def convert(parameter: inspect.Parameter, value: Any) -> Any:
        if not isinstance(value, dict):
            return value
        kind = parameter.annotation
        return (
            kind.from_dict(value, parameter.default)
            if issubclass(kind, Settings)
            else kind(**value)
        )

    return {name: convert(parameters[name], value) for name, value in options.items()}


def _read_settings(path: str) -> RunSettings:
    try:
        return RunSettings.from_dict(json.loads(Path(path).read_text()))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show()


def _build_parser(jobs: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plumecast", description="Features, forecasts and explanations on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    commands.add_parser("run", help="carry out or resume a whole run").add_argument(
        "config", type=_read_settings
    )
    commands.add_parser(
        "status", help="show the stages of the latest run"
    ).add_argument("output_dir")
    forecast = commands.add_parser(
        "forecast", help="forecast from a finished run as of an earlier day"
    )
    forecast.add_argument("config", type=_read_settings)
    forecast.add_argument("origin", help="the last day of history, as yyyy-MM-dd")
    forecast.add_argument(
        "--start", help="the first day of history; by default the first of the run"
    )
    old = commands.add_parser(
        "superseded",
        help="list the earlier versions of an output, which may be removed",
    )
    old.add_argument("output_dir")
    old.add_argument(
        "--keep", type=int, default=1, metavar="N", help="spare the latest N versions"
    )
    job = commands.add_parser("job", help="run one job over a data folder")
    job.add_argument("name", choices=jobs, metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--options",
        type=json.loads,
        default={},
        metavar="JSON",
        help="the job's keyword arguments",
    )
    for command in (forecast, job):
        command.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    jobs = discover_jobs()
    arguments = _build_parser(sorted(jobs)).parse_args(argv)
    match arguments.command:
        case "list":
            for name, job in jobs.items():
                print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        case "run":
            run(build_session(arguments.local), arguments.config).show()
        case "status":
            print(
                json.dumps(
                    run_status(build_session(arguments.local), arguments.output_dir),
                    indent=2,
                )
            )
        case "forecast":
            spark = build_session(arguments.local)
            _write_or_show(
                forecast_from(
                    spark, arguments.config, arguments.origin, arguments.start
                ),
                arguments.save,
            )
        case "superseded":
            for version in superseded(
                Folder(build_session(arguments.local), arguments.output_dir),
                arguments.keep,
            ):
                print(version.path)
        case "job":
            job = jobs[arguments.name]
            options = build_job_arguments(job, arguments.options)
            _write_or_show(
                job(build_session(arguments.local), arguments.data_dir, **options),
                arguments.save,
            )
