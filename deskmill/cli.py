"""Command-line interface. Each job is a subcommand whose options are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskmill import services
from deskmill.broker.push import batch_recipient_lists
from deskmill.ingest.arff import ingest_arff_files
from deskmill.ingest.people import select_age_group
from deskmill.ingest.vectors import ingest_dense_vectors, ingest_sparse_vectors
from deskmill.messaging.sync import sync_devices
from deskmill.metrics.file_jobs import evaluate_predictions
from deskmill.mining.file_jobs import mine_basket_files
from deskmill.models import file_jobs as model_jobs
from deskmill.search.file_jobs import merge_stored_indexes, update_stored_index
from deskmill.session import build_session
from deskmill.text.counting import count_words_in_files
from deskmill.weblog.traffic import log_file_stats

PACKAGES = "weblog ingest text broker messaging search streaming workflow directory features metrics mining models"
FILE_JOBS = (
    log_file_stats,
    count_words_in_files,
    select_age_group,
    ingest_dense_vectors,
    ingest_sparse_vectors,
    ingest_arff_files,
    batch_recipient_lists,
    sync_devices,
    update_stored_index,
    merge_stored_indexes,
    mine_basket_files,
    model_jobs.train_on_vector_files,
    model_jobs.cluster_vector_files,
    model_jobs.classify_arff_files,
    model_jobs.factorize_rating_files,
    evaluate_predictions,
)


def jobs() -> dict[str, Callable]:
    """Return all file jobs, table jobs and streaming services, keyed by name."""
    modules = (
        import_module(f"deskmill.{package}.queries") for package in PACKAGES.split()
    )
    return {function.__name__: function for function in FILE_JOBS} | discover_jobs(
        *modules, services
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Find the modules' public functions that return a DataFrame or StreamingQuery, keyed by name."""
    public_functions = (
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    )
    return {
        job.__name__: job
        for job in public_functions
        if get_type_hints(job)["return"] in (DataFrame, StreamingQuery)
    }


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for the ``offered`` jobs, defaulting to all `jobs`."""
    parser = argparse.ArgumentParser(
        prog="deskmill", description="Run one of the library's Spark jobs."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with that many cores"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as a new Parquet table instead of showing it",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job).replace("`", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if kwargs := _argparse_kwargs(hints[parameter.name]):
                required = parameter.default is inspect.Parameter.empty
                help_text = (
                    None
                    if required
                    else f"default: {parameter.default}".replace("%", "%%")
                )
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    required=required,
                    default=argparse.SUPPRESS,
                    help=help_text,
                    **kwargs,
                )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs for a type hint, or an empty dict if the CLI does not support the type."""
    if isinstance(hint, UnionType):
        hint = next(member for member in get_args(hint) if member is not NoneType)
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if hint in (str, int, float):
        return {"type": hint}
    if get_origin(hint) is Sequence and get_args(hint)[0] in (str, int, float):
        return {"type": get_args(hint)[0], "nargs": "*"}
    return {}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    spark = build_session(
        job.__name__, options.pop("local_cores"), dict(options.pop("conf"))
    )
    result = job(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=60)
