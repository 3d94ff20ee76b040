"""Run a job from the command line: ``python -m gamekin JOB TABLES_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from gamekin.jobs import (
    catalog,
    datasets,
    downloads,
    end_to_end,
    learning,
    ratings,
    reach,
    recommendations,
    releases,
    similarity,
    steps,
    streams,
    tags,
    titles,
)
from gamekin.session import build_session
from gamekin.sources import store
from gamekin.sources.csv_files import write_csv

JOB_MODULES = (
    downloads,
    catalog,
    ratings,
    tags,
    titles,
    datasets,
    similarity,
    recommendations,
    end_to_end,
    releases,
    reach,
    learning,
    streams,
    steps,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job_name, save_path, num_rows, conf = (
        options.pop(name) for name in ("job", "save", "show", "conf")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gamekin").setLevel(logging.INFO)

    spark = build_session(settings=dict(setting.split("=", 1) for setting in conf))
    result = all_jobs()[job_name](spark, **options)
    if not save_path:
        result.orderBy(*result.columns).show(num_rows, truncate=48)
    elif save_path.rstrip("/").endswith(".csv"):
        write_csv(result, save_path)
    else:
        store.write_table(result, save_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gamekin", description="Game catalog upkeep and recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("tables_dir", help="folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            arg_options = _argparse_options(parameter.annotation)
            command.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options
            )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="store the result: as CSV if PATH ends so, else as Parquet",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if nothing is saved",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _argparse_options(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        (element_type,) = get_args(annotation)
        return {
            "nargs": "+",
            "type": _true_or_false if element_type is bool else element_type,
        }
    return {"type": annotation if annotation in (int, float) else str}


def _true_or_false(word: str) -> bool:
    if word not in ("true", "false"):
        raise argparse.ArgumentTypeError("expected true or false")
    return word == "true"
