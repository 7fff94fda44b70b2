"""Command-line interface for analysing TSV exports, annotating reviews and running predefined queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewloom.functions.mentions import LOCATIONS
from reviewloom.jobs import annotation
from reviewloom.jobs.analysis import run_review_analysis
from reviewloom.learning.word_vectors import CONTEXT_COLUMNS
from reviewloom.queries import (
    exports,
    extraction,
    grammar,
    language,
    meanings,
    models,
    reports,
    reviews,
    streams,
    vectors,
    words,
)
from reviewloom.session import build_session
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.starter_lists import load_word_lists_with_fallback
from reviewloom.sources.storage import OutputFolder, require_input

_QUERY_MODULES = (
    exports,
    reviews,
    words,
    vectors,
    grammar,
    meanings,
    extraction,
    language,
    streams,
    models,
    reports,
)


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``reviewloom.queries``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _analyze(options: argparse.Namespace) -> None:
    spark = build_session()
    output = OutputFolder(spark, options.output)
    summary = run_review_analysis(
        options.input,
        load_word_lists_with_fallback(spark, options.word_lists),
        output,
        options.sample_size,
        options.seed,
        text_column=options.text_column,
        rating_column=options.rating_column,
        crlf=options.crlf,
        locations=options.locations,
        context_columns=options.context_columns,
    )
    output.subfolder("exports").read("account").orderBy("file_id").show(truncate=60)
    summary.show(vertical=True, truncate=False)
    output.subfolder("report").read("manifest").orderBy("report_no").show(
        truncate=False
    )


def _annotate(options: argparse.Namespace) -> None:
    spark = build_session()
    dataset = Dataset(spark, options.data_dir)
    model_folder = OutputFolder(spark, options.models)
    if not annotation.has_models(model_folder):
        annotation.train_models(
            dataset.spread_table("tagged_sentences", "sentence_id"), model_folder
        )
    annotation.annotate_reviews(
        dataset.texts, model_folder, OutputFolder(spark, options.output)
    ).show()


def _query(options: argparse.Namespace) -> None:
    spark = build_session()
    require_input(spark, options.data_dir, "tables")
    result = get_available_queries()[options.name](spark, options.data_dir)
    if options.output:
        result = OutputFolder(spark, options.output).write(options.name, result)
    result.show(truncate=80)


def _list(_: argparse.Namespace) -> None:
    for name, function in get_available_queries().items():
        print(f"{name:33}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewloom", description="Text analytics for product reviews on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    analyze = subparsers.add_parser(
        "analyze", help="run the whole analysis on TSV exports"
    )
    analyze.add_argument("input", help="a TSV file, or a folder of them")
    analyze.add_argument(
        "output", help="the folder for the stage tables, the report and the summary"
    )
    analyze.add_argument(
        "--word-lists",
        help="a folder of word list tables (default: small built-in ones)",
    )
    analyze.add_argument(
        "--sample-size",
        type=int,
        help="analyse a repeatable sample of this many reviews",
    )
    analyze.add_argument("--seed", type=int, default=42)
    analyze.add_argument(
        "--text-column",
        help="the column with the review text (default: guessed from the header)",
    )
    analyze.add_argument(
        "--rating-column",
        help="the column with the rating (default: guessed from the header)",
    )
    analyze.add_argument(
        "--locations",
        nargs="+",
        default=LOCATIONS,
        help="the places and retailers to look for",
    )
    analyze.add_argument(
        "--crlf", action="store_true", help="the files end their lines as Windows does"
    )
    analyze.add_argument(
        "--context-columns",
        type=int,
        default=CONTEXT_COLUMNS,
        help="how many contexts the word vectors tell apart",
    )
    analyze.set_defaults(run=_analyze)

    annotate = subparsers.add_parser(
        "annotate",
        help="tag and parse the reviews of a table folder with stored models",
    )
    annotate.add_argument("data_dir")
    annotate.add_argument(
        "models",
        help="the folder of the models; if they are missing, they are trained first",
    )
    annotate.add_argument(
        "output", help="the folder for the annotated tokens and the name chunks"
    )
    annotate.set_defaults(run=_annotate)

    query = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query.add_argument(
        "name",
        choices=get_available_queries(),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="also store the whole result in this folder, under the query's name",
    )
    query.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(run=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(str(exc)) from None
