"""Command-line interface: ``python -m churnspark <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from churnspark.model import FeatureOptions
from churnspark.operators.balance import OVERSAMPLING_RATIO
from churnspark.operators.forecast import MONTHS_AHEAD
from churnspark.operators.logistic import FitSettings
from churnspark.operators.neighbours import N_NEIGHBOURS
from churnspark.operators.oversampling import Oversampling
from churnspark.plans import (
    decisions,
    evaluation,
    experiments,
    explanations,
    features,
    incremental,
    inference,
    intake,
    preparation,
    profiling,
    retention,
    splits,
    steps,
    training,
)
from churnspark.schema import CUTOFF_MONTH, SEED, TREND_ROWS
from churnspark.session import build_session
from churnspark.sources.tables import write_table
from churnspark.streaming import customers, feed, learning

_JOB_MODULES = (
    intake,
    features,
    splits,
    preparation,
    profiling,
    training,
    experiments,
    inference,
    evaluation,
    decisions,
    explanations,
    retention,
    incremental,
    feed,
    customers,
    learning,
    steps,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("churnspark").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public jobs whose required parameters are exactly ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_arguments(function) == ["spark", "data_dir"]
    }


def _get_required_arguments(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters
    return [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]


def _features(args: argparse.Namespace) -> None:
    features.preprocess_files(
        build_session(),
        args.panel,
        args.price_index,
        args.output,
        _build_feature_options(args),
    )


def _train(args: argparse.Namespace) -> None:
    options = training.TrainingOptions(
        features=_build_feature_options(args),
        cutoff_month=args.cutoff_month,
        cutoff_date=args.cutoff_date,
        truncate=args.truncate,
        oversampling=(
            Oversampling(args.ratio, args.neighbours, args.seed, args.rotations)
            if args.ratio
            else None
        ),
        fit=FitSettings(c=args.c),
        ordinary_csv=args.ordinary_csv,
    )
    run = training.train(
        build_session(), args.panel, args.price_index, args.model, options
    )
    print(json.dumps(run.metrics.first().asDict()))


def _infer(args: argparse.Namespace) -> None:
    options = inference.InferenceOptions(
        args.months_ahead,
        args.train_medians,
        args.recompute_first_step,
        args.ordinary_csv,
    )
    inference.infer(
        build_session(), args.panel, args.price_index, args.model, args.output, options
    )


def _run(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(build_session(), args.data, **job_kwargs)
    if args.output:
        write_table(result_df, f"{args.output}/result")
    else:
        result_df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _build_feature_options(args: argparse.Namespace) -> FeatureOptions:
    return FeatureOptions(args.match_year, args.slope_min_values)


def _build_parser() -> argparse.ArgumentParser:
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--panel",
        required=True,
        help="the customer panel: CSV files, or a path ending in .parquet",
    )
    input_args.add_argument(
        "--price-index",
        required=True,
        help="the price index: CSV, or a path ending in .parquet",
    )
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument(
        "--ordinary-csv",
        action="store_true",
        help="allow quoted line breaks and numbers like 1e3",
    )
    feature_args = argparse.ArgumentParser(add_help=False)
    feature_args.add_argument(
        "--match-year",
        action="store_true",
        help="look prices up by year and month, not month alone",
    )
    feature_args.add_argument(
        "--slope-min-values",
        type=int,
        default=TREND_ROWS,
        help="the values a slope needs: 2 or 3",
    )

    parser = argparse.ArgumentParser(
        prog="churnspark", description="Customer churn analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    command = commands.add_parser(
        "features", parents=[input_args, feature_args], help="write the feature table"
    )
    command.add_argument("--output", required=True, help="the folder to write to")
    command.set_defaults(command=_features)

    command = commands.add_parser(
        "train",
        parents=[input_args, csv_args, feature_args],
        help="fit, test and save a model",
    )
    command.add_argument("--model", required=True, help="the model folder to write")
    command.add_argument(
        "--cutoff-month",
        type=int,
        default=CUTOFF_MONTH,
        help="the first test month of the year",
    )
    command.add_argument(
        "--cutoff-date",
        type=date.fromisoformat,
        help="the first test date, in place of a month",
    )
    command.add_argument(
        "--truncate",
        action="store_true",
        help="drop all rows after a customer's first churn",
    )
    command.add_argument(
        "--ratio",
        type=float,
        default=OVERSAMPLING_RATIO,
        help="the oversampling ratio; 0 for none",
    )
    command.add_argument(
        "--neighbours",
        type=int,
        default=N_NEIGHBOURS,
        help="the neighbours to interpolate towards",
    )
    command.add_argument(
        "--rotations",
        type=int,
        help="search neighbours approximately, under this many rotations",
    )
    command.add_argument(
        "--seed", type=int, default=SEED, help="the seed of the oversampling"
    )
    command.add_argument(
        "--c", type=float, default=1.0, help="the inverse strength of the penalty"
    )
    command.set_defaults(command=_train)

    command = commands.add_parser(
        "infer", parents=[input_args, csv_args], help="score present and future months"
    )
    command.add_argument("--model", required=True, help="the model folder to read")
    command.add_argument("--output", required=True, help="the folder to write to")
    command.add_argument(
        "--months-ahead",
        type=int,
        default=MONTHS_AHEAD,
        help="how many months to forecast",
    )
    command.add_argument(
        "--train-medians",
        action="store_true",
        help="fill gaps with the model's saved medians",
    )
    command.add_argument(
        "--recompute-first-step",
        action="store_true",
        help="give next month fresh trends",
    )
    command.set_defaults(command=_infer)

    command = commands.add_parser("run", help="run any job on a data folder")
    command.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name that the command 'jobs' lists",
    )
    command.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    command.add_argument(
        "--output",
        help="the folder for the job's files and its result; without it, show a few rows",
    )
    command.set_defaults(command=_run)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
