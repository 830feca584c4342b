"""Command-line interface: ``python -m bursar <job> <source> [options]``.

Each public function in a ``jobs`` module is exposed as a subcommand, with CLI arguments derived
from its signature.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from bursar.operators.analysis import jobs as analysis
from bursar.operators.intake import jobs as intake
from bursar.operators.models import jobs as models
from bursar.operators.posting import jobs as posting
from bursar.operators.posting.adjustments import Rule
from bursar.operators.reporting import jobs as reporting
from bursar.plans.workspace import scratch_scope
from bursar.session import build_session
from bursar.sources import jobs as sources
from bursar.sources.database import Database
from bursar.streaming import jobs as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, intake, posting, streams, reporting, analysis, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_HELP = {
    "source": "folder of the ledger, and of the feeds unless --feeds is given",
    "target": "folder to publish to; without it, a new one under spark.checkpoint.dir",
    "feeds": "folder of the feeds",
    "today": "the business date (default: %(default)s)",
    "corrected": "use the corrected rules instead of the standing ones",
    "rate": "fine per day late (default: %(default)s)",
    "batches": "number of micro-batches to replay the feed in (default: %(default)s)",
    "database": 'JSON file of the form {"url": "jdbc:...", "properties": {"user": ...}}',
    "later": "folder of the later ledger",
    "rules": 'each a JSON object such as {"where": "balance <= 0", "values": {"late_fine": "0"}}',
    "arguments": "JSON object with a value for each :name in the SQL",
}


def _json_object(text: str) -> dict[str, Any]:
    return json.loads(text, parse_float=Decimal)


def _rule(text: str) -> Rule:
    return Rule(**json.loads(text))


def _database_file(path: str) -> Database:
    """Load connection settings from a file, since command lines are visible to other users."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


_ARGUMENT_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat},
    Decimal: {"type": Decimal},
    Sequence[Rule]: {"nargs": "+", "type": _rule},
    Database: {"type": _database_file},
    int | None: {"type": int},
    Sequence[str]: {"nargs": "+"},
    Sequence[int] | None: {"nargs": "+", "type": int},
    Mapping[str, Any]: {"type": _json_object},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bursar", description="Tuition-ledger jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            options = {
                "help": _HELP.get(parameter.name),
                **_ARGUMENT_OPTIONS_BY_TYPE.get(parameter.annotation, {}),
            }
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **options)
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job_name, output_path, num_rows = (
        args.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bursar").setLevel(logging.INFO)

    spark = build_session()
    with scratch_scope(spark):
        result_df = JOBS[job_name](spark, **args)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(num_rows, truncate=False)
