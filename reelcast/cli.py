"""Run any job in :mod:`reelcast.plans` from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame

from reelcast.models.families import FAMILIES
from reelcast.options import FULL, QUICK, Options
from reelcast.plans import (
    baseline,
    deliveries,
    effects,
    evaluation,
    explanations,
    film_features,
    names,
    preparation,
    selection,
    streams,
    submission,
    training,
    tuning,
)
from reelcast.session import build_session
from reelcast.sources.schemas import TABLES, SchemaError
from reelcast.sources.store import Store

_FAMILIES = {family.name: family for family in FAMILIES}
_MODULES = (
    submission,
    preparation,
    film_features,
    names,
    selection,
    effects,
    baseline,
    tuning,
    training,
    evaluation,
    explanations,
    deliveries,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = _get_job_kwargs(args)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(f"reelcast {args.job}")
    try:
        result_df = JOBS[args.job](spark, args.data or dict(args.table), **job_kwargs)
    except (FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    store = Store(spark, args.output)
    table_name = f"{args.job}_result"
    store.write(table_name, result_df).show(args.show)
    print(f"The result is in {store.current(table_name).path}")


def _get_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments for the selected job. Raise ``ValueError`` for flags the job does not support."""
    job_params = inspect.signature(JOBS[args.job]).parameters
    overrides = {
        field.name: value
        for field in fields(Options)
        if (value := getattr(args, field.name)) is not None
    }
    if overrides and "options" not in job_params:
        raise ValueError(f"{args.job} takes no modelling options")
    for name in ("family", "first_hidden_year"):
        if getattr(args, name) is not None and name not in job_params:
            raise ValueError(f"{args.job} takes no --{name.replace('_', '-')}")
    candidate_kwargs = {
        "output_dir": args.output,
        "options": replace(QUICK if args.quick else FULL, **overrides),
        "family": _FAMILIES.get(args.family),
        "first_hidden_year": args.first_hidden_year,
    }
    return {
        name: value
        for name, value in candidate_kwargs.items()
        if name in job_params and value is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="reelcast",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data", metavar="FOLDER", help="the folder that holds the input tables"
    )
    source.add_argument(
        "--table",
        metavar="NAME=PATH",
        type=_location,
        action="append",
        help="one input table",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="where to write"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=10,
        help="how many rows of the result to print",
    )

    modelling = parser.add_argument_group(
        "modelling options", "described in reelcast.options"
    )
    modelling.add_argument("--quick", action="store_true", help="grow few trees")
    modelling.add_argument(
        "--family",
        choices=_FAMILIES,
        help="the model of predict_revenue; default: depthwise",
    )
    modelling.add_argument(
        "--first-hidden-year",
        type=int,
        help="where backtest_recent_films starts; default: 2017",
    )
    for field in fields(Options):
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if field.type is bool
            else {"type": field.type}
        )
        modelling.add_argument(
            f"--{field.name.replace('_', '-')}",
            help=f"default: {field.default}",
            **kwargs,
        )
    return parser


def _location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with NAME one of {', '.join(TABLES)}"
        )
    return name, path
