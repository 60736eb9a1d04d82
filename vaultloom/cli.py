"""Command-line interface for running any job or report by name."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from getpass import getpass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vaultloom.queries import (
    activity,
    archive,
    exchange,
    links,
    notes,
    reconcile,
    streams,
    suggestions,
    sync,
    tasks,
)
from vaultloom.rules import Rules
from vaultloom.session import build_session
from vaultloom.sources.scratch import scratch_scope

_QUERY_MODULES = (
    sync,
    tasks,
    notes,
    reconcile,
    archive,
    links,
    activity,
    streams,
    exchange,
    suggestions,
)
_SECRET_ENV_VARS = {
    "password": "VAULTLOOM_PASSWORD",
    "new_password": "VAULTLOOM_NEW_PASSWORD",
}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``vaultloom.queries`` functions that take a ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vaultloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in available_queries().items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("--state", help="the state folder; default: a fresh one")
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="the local run time; default: now",
        )
        subparser.add_argument(
            "--rules", type=Path, help="a JSON file of settings to override"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; default: print a sample"
        )
        subparser.add_argument(
            "--fresh-files",
            action="store_true",
            help="take the vault from the input folder even if the state folder has one",
        )
        if "root" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--root", required=True, help="the folder that holds the vault"
            )
    return parser


def _parse_settings(args: argparse.Namespace) -> dict:
    rules = Rules(**json.loads(args.rules.read_text())) if args.rules else Rules()
    utc_offset = timedelta(minutes=rules.utc_offset_minutes)
    as_of = args.as_of or datetime.now(UTC).replace(microsecond=0)
    if as_of.tzinfo:
        as_of = as_of.astimezone(UTC).replace(tzinfo=None) + utc_offset
    settings = {
        "as_of": as_of,
        "state_dir": args.state,
        "rules": rules,
        "fresh_files": args.fresh_files,
    }
    if "root" in args:
        settings["root"] = args.root
    for name, env_var in _SECRET_ENV_VARS.items():
        if name in inspect.signature(args.query).parameters:
            settings[name] = os.environ.get(env_var) or getpass(
                f"{name.replace('_', ' ')}: "
            )
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line, and write or print its result."""
    args = _build_parser().parse_args(argv)
    settings = _parse_settings(args)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result_df = args.query(spark, args.data_dir, **settings)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)
