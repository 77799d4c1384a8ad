"""The command line: run a project or a step, score new rows with its champion, or show a ready-made query."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import SparkSession

from modelyard.config import load_config
from modelyard.plans.lifecycle import STEPS, predict_deployed, run_project, run_step
from modelyard.runtime import build_session
from modelyard.sources.readers import Source, read_source


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point of ``python -m modelyard``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    arguments.command(build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="modelyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a project from its source to a monitored champion"
    )
    run_parser.add_argument("config", help="the project's TOML file")
    run_parser.add_argument(
        "--run-id", help="continue this run, skipping the steps that it has finished"
    )
    run_parser.add_argument(
        "--until", choices=STEPS, default=list(STEPS)[-1], help="stop after this step"
    )
    run_parser.set_defaults(command=_run_command)

    step_parser = subparsers.add_parser(
        "step", help="run one step by itself on the tables that the project names"
    )
    step_parser.add_argument("name", choices=STEPS)
    step_parser.add_argument("config", help="the project's TOML file")
    step_parser.add_argument(
        "--values",
        type=json.loads,
        default={},
        help="the JSON that the step before it printed",
    )
    step_parser.set_defaults(command=_step_command)

    score_parser = subparsers.add_parser(
        "score",
        help="predict every row of a source with the project's deployed champion",
    )
    score_parser.add_argument("config", help="the project's TOML file")
    score_parser.add_argument("path", help="the path or table name of the rows")
    score_parser.add_argument("--type", default="parquet", help="their source type")
    score_parser.add_argument(
        "--into",
        default="predictions",
        help="the workspace table to replace with the result",
    )
    score_parser.set_defaults(command=_score_command)

    query_parser = subparsers.add_parser(
        "query", help="show the first rows of a ready-made query"
    )
    query_parser.add_argument(
        "name",
        help="module and function under modelyard.queries, such as monitoring.daily_drift",
    )
    query_parser.add_argument("folder", help="the folder of subscriber tables")
    query_parser.set_defaults(command=_query_command)
    return parser


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    steps = dict(islice(STEPS.items(), list(STEPS).index(arguments.until) + 1))
    run = run_project(*load_config(spark, arguments.config), arguments.run_id, steps)
    print(json.dumps({"run_id": run.id, **run.values}, indent=2))


def _step_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        json.dumps(
            run_step(
                *load_config(spark, arguments.config),
                arguments.name,
                **arguments.values,
            )
        )
    )


def _score_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    project, workspace = load_config(spark, arguments.config)
    input_df = read_source(
        spark, Source(arguments.type, arguments.path), project.readers
    )
    workspace.overwrite(arguments.into, predict_deployed(project, workspace, input_df))
    print(workspace.location(arguments.into))


def _query_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    pkgutil.resolve_name(f"modelyard.queries.{arguments.name}")(
        spark, arguments.folder
    ).show()
