"""CLI that exposes each query and job in ``feverline.plans`` as a subcommand, with its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from feverline.columns import Keys
from feverline.plans import (
    backtests,
    comparisons,
    delays,
    features,
    forecasts,
    full_season,
    ingest,
    quality,
    scoring,
    streams,
    surveillance,
    weather,
)
from feverline.reporting import JobResult, log
from feverline.session import build_session
from feverline.sources import files
from feverline.sources.parquet import MissingInputError, Source, write_table

PLANS = (
    ingest,
    quality,
    surveillance,
    delays,
    weather,
    features,
    backtests,
    forecasts,
    scoring,
    comparisons,
    streams,
    full_season,
)

# argparse settings by parameter type. Parameters of other types, such as scoring rules, keep their defaults.
_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    Source: {"metavar": "PATH"},
    Source | None: {"metavar": "PATH"},
    Sequence[Source]: {"metavar": "PATH", "nargs": "*"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    Keys: {"nargs": "*"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+", "required": False},
}


def discover_commands() -> dict[str, Callable[..., Any]]:
    """Return the public functions in the plan modules that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in PLANS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.WARNING if options["quiet"] else logging.INFO)
    try:
        _run_command(options)
    except (
        MissingInputError,
        FileExistsError,
        ValueError,
        SparkRuntimeException,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_command(options: dict[str, Any]) -> None:
    command = discover_commands()[options["command"]]
    arguments = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_command_parameters(command)
    }
    result = command(build_session(options["master"]), **arguments)
    result_df, report = (
        (result.table, result.report) if isinstance(result, JobResult) else (result, {})
    )
    for name, finding in report.items():
        if options["save_findings"] and isinstance(finding, DataFrame):
            write_table(finding, files.join(options["save_findings"], name))
    if options["save"]:
        write_table(result_df, options["save"])
    else:
        result_df.show(options["show"], truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feverline", description="Weekly disease surveillance and forecasting."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in discover_commands().items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_command_parameters(command):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            elif parameter.annotation in _OPTION_TYPES:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        general = subparser.add_argument_group("general options")
        general.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result here instead of showing it",
        )
        if inspect.signature(command).return_annotation is JobResult:
            general.add_argument(
                "--save-findings",
                metavar="PATH",
                help="write findings that are tables here, whole",
            )
        general.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: %(default)s"
        )
        general.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        general.add_argument("--quiet", action="store_true", help="log only warnings")
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if default is inspect.Parameter.empty:
        option_kwargs = {"required": True}
    else:
        option_kwargs = {"default": default, "help": "default: %(default)s"}
    parser.add_argument(
        f"--{name.replace('_', '-')}", **(option_kwargs | _OPTION_TYPES[annotation])
    )


def _get_command_parameters(command: Callable[..., Any]) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    ]


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(parameter.default):
        fields = dataclasses.fields(parameter.default)
        return dataclasses.replace(
            parameter.default, **{field.name: options[field.name] for field in fields}
        )
    return options.get(parameter.name, parameter.default)
