"""Command-line interface for running a plan on a directory of source tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from itinera import plans
from itinera.forecasting.splits import NotEnoughHistory
from itinera.forecasting.suites import SuiteSettings
from itinera.forecasting.trees import SLOW_LEARNING_BOOSTING
from itinera.session import TREE_TASKS_KEY, build_session
from itinera.sources.layers import Layers
from itinera.sources.tables import SourceError

log = logging.getLogger(__name__)

# Plan parameters exposed on the command line, mapped to their flag and ``add_argument`` keyword arguments.
_OPTIONS = {
    "max_per_country": ("--max-per-country", {"type": int}),
    "total_budget": ("--total-budget", {"type": float}),
    "ceiling": ("--ceiling", {"type": float}),
    "files": ("--files", {"help": "the table or folder of delivered files"}),
    "csv_copies": ("--csv-copies", {"action": "store_true"}),
    "train_medians": ("--train-medians", {"action": "store_true"}),
    "whole_periods": ("--whole-periods", {"action": "store_true"}),
    "settings": (
        "--gentle-boosting",
        {
            "action": "store_const",
            "const": SuiteSettings(boosting=SLOW_LEARNING_BOOSTING),
        },
    ),
}


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans by name: the public functions in ``itinera.plans`` that take ``(spark, source_dir)``."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if _get_parameter_names(function)[:2] == ["spark", "source_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the plan named on the command line and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("itinera").setLevel(logging.INFO)
    spark = build_session(
        args.master, {TREE_TASKS_KEY: str(args.tree_tasks)} if args.tree_tasks else None
    )
    plan_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in _get_parameter_names(args.plan)
    }
    try:
        result_df = args.plan(spark, **plan_kwargs)
    except (SourceError, NotEnoughHistory) as error:
        log.error("%s stopped: %s", args.name, error)
        return 1
    if args.csv:
        result_df = Layers(spark, args.output_dir).export(
            f"{args.name}_result", result_df
        )
    result_df.show(args.rows)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="itinera", description="Travel-demand analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="PLAN")
    for name, plan in sorted(discover_plans().items()):
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(plan=plan, tree_tasks=None)
        subparser.add_argument("source_dir", help="the folder of the source tables")
        subparser.add_argument(
            "--output-dir",
            help="where to write; by default a new folder in spark.checkpoint.dir",
        )
        subparser.add_argument(
            "--csv", action="store_true", help="also export the whole result as CSV"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        if "settings" in _get_parameter_names(plan):
            subparser.add_argument(
                "--tree-tasks",
                type=int,
                help="over how many tasks each tree model is fitted",
            )
        for parameter, (flag, argument_kwargs) in _OPTIONS.items():
            if parameter in _get_parameter_names(plan):
                subparser.add_argument(
                    flag, dest=parameter, default=argparse.SUPPRESS, **argument_kwargs
                )
    return parser


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
