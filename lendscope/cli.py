"""CLI with one subcommand per entry point and one option per keyword-only argument."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from lendscope.queries import bureau, catalog, ledger, lending, payments, snapshot
from lendscope.session import build_session
from lendscope.sinks.runs import publish

AREAS = (lending, ledger, payments, bureau, catalog, snapshot)

_OPTION_SETTINGS: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    float: {"type": float},
    int: {"type": int},
    int | None: {"type": int},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[int]: {"nargs": "*", "type": int},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "*"},
}


def discover_entry_points(
    areas: Sequence[ModuleType] = AREAS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in areas
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(areas: Sequence[ModuleType] = AREAS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendscope")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in discover_entry_points(areas).items():
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--data", required=True, help="folder of tables, or a JDBC URL"
        )
        subparser.add_argument(
            "--result", help="publish the result here instead of showing it"
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    # Without --output, a job would publish to a temp directory deleted on exit.
                    required=parameter.name == "output",
                    default=parameter.default,
                    help=None if parameter.default is None else "default: %(default)s",
                    **_OPTION_SETTINGS[parameter.annotation],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = AREAS
) -> None:
    options = vars(build_parser(areas).parse_args(argv))
    function, source, result_path = (
        options.pop(name) for name in ("function", "data", "result")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lendscope").setLevel(logging.INFO)
    result_df = function(build_session(), source, **options)
    if result_path:
        publish(result_df, result_path, "rows")
    else:
        result_df.show(truncate=40)
