"""Command-line interface. Each command wraps a library function and exposes its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from namesieve.jobs import (
    audit,
    customers,
    ingest,
    merge,
    reports,
    runs,
    screen,
    streams,
)
from namesieve.plans.catalog import QUERIES
from namesieve.session import build_session

JOBS: dict[str, Callable[..., Any]] = {
    "ingest": ingest.ingest_list_files,
    "merge": merge.merge_entities,
    "screen": screen.screen_customer_file,
    "daily-run": runs.daily_run,
    "rebuild": runs.rebuild,
    "backlog": runs.work_off_backlog,
    "import-history": ingest.import_history,
    "compact": merge.compact_entities,
    "restore": merge.restore_entities,
    "rescreen": screen.rescreen_customer_file,
    "check-customers": customers.check_customer_file,
    "update-customers": customers.update_customers,
    "alerts": screen.read_alerts,
    "entities": audit.entities,
    "history": audit.history,
    "diff": audit.diff,
    "growth": reports.raw_growth,
    "reconcile": reports.reconcile,
    "trace-alerts": reports.trace_alerts,
    "dossiers": reports.dossiers,
    "stream-lines": streams.land_lines,
    "stream-entities": streams.merge_rows,
    "stream-list-matches": streams.screen_rows,
    "stream-customers": streams.screen_updates,
    "stream-payments": streams.screen_payments,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Counts are printed as JSON; DataFrames are shown or saved as Parquet."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    spark_conf = dict(options.pop("conf"))
    save_to = options.pop("save_to", None)
    num_rows = options.pop("show", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("namesieve").setLevel(logging.INFO)

    result = function(
        build_session(f"namesieve {function.__name__}", spark_conf), **options
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and save_to:
        result.write.parquet(save_to)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=False)
    else:
        print(json.dumps(result, default=dataclasses.asdict))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand per job and the named queries nested under ``query``."""
    parser = argparse.ArgumentParser(
        prog="namesieve", description="Watchlist history and name screening on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = _add_commands(parser, JOBS, "COMMAND")
    _add_commands(
        subparsers.add_parser(
            "query", help="Run a named query over a folder of tables."
        ),
        QUERIES,
        "QUERY",
    )
    return parser


def _add_commands(
    parser: argparse.ArgumentParser,
    functions: Mapping[str, Callable[..., Any]],
    metavar: str,
) -> Any:
    subparsers = parser.add_subparsers(required=True, metavar=metavar)
    for name, function in functions.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        type_hints = typing.get_type_hints(function)
        _session, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter, type_hints[parameter.name])
        if type_hints["return"] is DataFrame:
            subparser.add_argument(
                "--save-to",
                metavar="PATH",
                help="write all rows to a new Parquet folder",
            )
            subparser.add_argument(
                "--show",
                metavar="ROWS",
                type=int,
                default=20,
                help="otherwise print this many",
            )
    return subparsers


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: Any
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_type, *_none = typing.get_args(annotation) or [annotation]
    converter = datetime.fromisoformat if option_type is datetime else option_type
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
