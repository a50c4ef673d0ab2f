"""Run the jobs and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortkit.models import queries as models
from cohortkit.plans.border import queries as border
from cohortkit.plans.coverage import queries as coverage
from cohortkit.plans.disability import queries as disability
from cohortkit.plans.occupations import queries as occupations
from cohortkit.plans.outcomes import queries as outcomes
from cohortkit.plans.qualifications import queries as qualifications
from cohortkit.plans.refresh import queries as refresh
from cohortkit.plans.roll import queries as roll
from cohortkit.plans.service import queries as service
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.session import build_session
from cohortkit.sources.mapping import read_mapping
from cohortkit.streaming import queries as streaming

SUBJECT_PACKAGES = (
    refresh,
    service,
    disability,
    qualifications,
    roll,
    outcomes,
    occupations,
    border,
    coverage,
    models,
    streaming,
)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _years(text: str) -> list[int]:
    return [int(year) for year in text.split(",")]


def _days(text: str) -> list[date]:
    return [date.fromisoformat(date_str) for date_str in text.split(",")]


def _toml_file_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    def parse_file(path: str) -> object:
        try:
            return parse(Path(path).read_text(encoding="utf-8"))
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_file


# The argparse type and help text for each entry point parameter.
OPTIONS = {
    "release_dir": (str, "folder with the source tables of a release"),
    "delivery_dir": (str, "folder in which Parquet files of the source table arrive"),
    "spreadsheet_dir": (str, "folder with dataset=<name>/*.csv"),
    "output_dir": (
        str,
        "project area, with the stored tables and any imported hand-coding",
    ),
    "database": (str, "catalog database for the views"),
    "rules": (
        _toml_file_type(ServiceRules.from_toml),
        "TOML file with codes, employers and cut-offs",
    ),
    "mapping": (
        _toml_file_type(read_mapping),
        "TOML file on how the release's structure differs",
    ),
    "quarters": (_days, "first days of the quarters, such as 2021-10-01,2022-01-01"),
    "first_day": (date.fromisoformat, "the first day that counts"),
    "last_day": (date.fromisoformat, "the last day that counts"),
    "data_start": (
        date.fromisoformat,
        "a day in the first month that the payroll covers",
    ),
    "since": (
        _moment,
        "load time, UTC unless stated, up to which a missing table is first built",
    ),
    "years": (_years, "the years to report on, such as 2019,2021"),
    "data_end": (date.fromisoformat, "a day in the last month that the payroll covers"),
    "seed": (
        int,
        "number from which all chance is drawn; for rounding it must be secret",
    ),
    "min_people": (int, "fewest people in a cell that is released"),
    "word": (str, "what to look for in the texts"),
    "min_known": (int, "fewest known travellers on a group voyage"),
    "min_share": (float, "least share of known travellers on a group voyage"),
}


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in SUBJECT_PACKAGES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, exposing its parameters as options."""
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_entry_points().items():
        doc = inspect.getdoc(function)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=doc)
        subparser.set_defaults(function=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            arg_type, help_text = OPTIONS[parameter.name]
            # The Python API only warns if the secret seed is missing, but the CLI requires it.
            requires_seed = parameter.name == "seed" and parameter.default is None
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_type,
                help=help_text,
                required=parameter.default is parameter.empty or requires_seed,
                default=argparse.SUPPRESS,
            )
        subparser.add_argument(
            "--save", help="new folder for the result, instead of showing its top"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments, run the selected command, and save or show its result."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortkit").setLevel(logging.INFO)
    result_df = function(spark or build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
