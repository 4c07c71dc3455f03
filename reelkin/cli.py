"""Command-line interface: generate recommendations from CSV files, or run any job on a directory of tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from reelkin import plans, streaming
from reelkin.model import EmptyModelError, NoMatchError
from reelkin.plans.inputs import resolve_output_dir
from reelkin.plans.recommend import recommend_from_files
from reelkin.session import build_session
from reelkin.settings import COSINE_PRESET, EUCLIDEAN_PRESET, DEFAULT_TOP_N
from reelkin.sources.stored import publish, read_published

PRESETS = {"knn": EUCLIDEAN_PRESET, "cosine": COSINE_PRESET}
_PREVIEW_ROWS = 20


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    if function.__module__ == module_info.name and not name.startswith(
                        "_"
                    ):
                        jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (EmptyModelError, NoMatchError) as error:
        parser.exit(1, f"error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelkin", description="Item-to-item film recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    recommend_parser = subparsers.add_parser(
        "recommend", help="fit on CSV files and answer a title or a table of requests"
    )
    recommend_parser.set_defaults(command=_recommend)
    recommend_parser.add_argument("folder", help="the folder that holds both files")
    query_group = recommend_parser.add_mutually_exclusive_group(required=True)
    query_group.add_argument(
        "--title", nargs="+", help="a roughly spelled title, or several to be blended"
    )
    query_group.add_argument(
        "--requests", help="a Parquet table with request_id and query_text"
    )
    recommend_parser.add_argument("--movies-file", default="movies.csv")
    recommend_parser.add_argument("--ratings-file", default="ratings.csv")
    recommend_parser.add_argument(
        "--preset",
        choices=PRESETS,
        default="knn",
        help="support thresholds and default metric",
    )
    recommend_parser.add_argument(
        "--metric", help="a distance or similarity, in place of the preset's"
    )
    recommend_parser.add_argument(
        "--centered", action="store_true", help="subtract each title's mean rating"
    )
    recommend_parser.add_argument(
        "--rank", type=int, help="the number of latent features"
    )
    recommend_parser.add_argument(
        "--top-n", type=int, default=DEFAULT_TOP_N, help="the length of each list"
    )
    recommend_parser.add_argument(
        "--output",
        help="where to write; by default a new folder under spark.checkpoint.dir",
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job and store what it returns in <output>/result"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of Parquet tables")
    run_parser.add_argument("output")

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _recommend(arguments: argparse.Namespace) -> None:
    spark = build_session()
    preset = PRESETS[arguments.preset]
    output = resolve_output_dir(spark, arguments.output)
    titles = arguments.title
    if titles:
        query = titles[0] if len(titles) == 1 else titles
    else:
        query = spark.read.parquet(arguments.requests)
    recommendations_df = recommend_from_files(
        spark,
        arguments.folder,
        query,
        movies_file=arguments.movies_file,
        ratings_file=arguments.ratings_file,
        top_n=arguments.top_n,
        rank=arguments.rank,
        settings=replace(
            preset,
            metric=arguments.metric or preset.metric,
            centered=arguments.centered,
        ),
        output=output,
    )
    read_published(spark, f"{output}/shape").show()
    if titles:
        read_published(spark, f"{output}/candidates").orderBy(
            "rank", "query_text"
        ).show(_PREVIEW_ROWS, truncate=False)
    recommendations_df.orderBy("request_id", "rank").show(
        max(arguments.top_n, _PREVIEW_ROWS), truncate=False
    )


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = (
        {"output": arguments.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(build_session(), arguments.data_dir, **options)
    publish(result_df, f"{arguments.output}/result").show(_PREVIEW_ROWS, truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
