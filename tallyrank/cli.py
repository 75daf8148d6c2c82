"""The command line: start a job by name."""

import argparse
import inspect
import re
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyrank.jobs.custom import load_custom_job
from tallyrank.jobs.load import load_new_files
from tallyrank.jobs.report import run_report
from tallyrank.jobs.top_n import run_top_n
from tallyrank.jobs.validate import Counters, run_validate
from tallyrank.records import TOP_COUNT
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.versions import VersionedTable


def main() -> None:
    """Run the job specified on the command line."""
    run(sys.argv[1:])


def run(argv: Sequence[str], spark: SparkSession | None = None) -> object:
    """Run the job specified by ``argv`` and return its result. No job runs if ``argv`` is invalid.

    Accepts a built-in job name or the qualified name of a custom ``Job``. Reuses the given or
    active session if there is one, in which case ``--master`` and ``--name`` must match it.
    Otherwise, creates a session from those options and stops it afterwards.
    """
    parser = _build_parser()
    is_custom_job = bool(argv) and re.fullmatch(r"\w+([.:]\w+)+", argv[0])
    args = (
        _parse_custom_job_args(parser, argv)
        if is_custom_job
        else parser.parse_args(argv)
    )
    spark = spark or SparkSession.getActiveSession()
    if spark is not None:
        context = spark.sparkContext
        for requested, actual in (
            (args.master, context.master),
            (args.name, context.appName),
        ):
            if requested not in (None, actual):
                parser.error(
                    f"cannot use {requested!r}: a session is running already, as {actual!r}"
                )
        return args.run(spark, args)
    builder = SparkSession.builder.appName(args.name or f"tallyrank {args.job}")
    if args.master:
        builder = builder.master(args.master)
    with builder.getOrCreate() as session:
        return args.run(session, args)


def _parse_custom_job_args(
    parser: argparse.ArgumentParser, argv: Sequence[str]
) -> argparse.Namespace:
    name, *arguments = argv
    try:
        job = load_custom_job(name, arguments)
    except Exception as error:
        parser.error(f"cannot set up the job {name}: {error}")
    return argparse.Namespace(
        job=name, master=None, name=None, run=lambda spark, _: job.run(spark)
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> Counters:
    counters = run_validate(spark, args.input, args.output)
    print(counters)
    return counters


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    run_report(spark, args.input, args.output)


def _sort(spark: SparkSession, args: argparse.Namespace) -> None:
    run_top_n(spark, args.input, args.output, args.partitions, args.top_count)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"loaded {load_new_files(VersionedTable(spark, args.output), args.input)} files"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    HadoopPath(spark, args.output).require_absent()
    args.query(spark, args.input).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyrank", description=__doc__, allow_abbrev=False
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        handler: Callable, *names: str, summary: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            names[0],
            aliases=names[1:],
            help=summary,
            description=summary,
            allow_abbrev=False,
        )
        if handler in (_load, _query):
            job_parser.add_argument(
                "-i", "--input", required=True, help="folder to read"
            )
        else:
            input_help = "files, folders and wildcard patterns, separated by commas"
            job_parser.add_argument(
                "-i", "--input", required=True, type=_parse_input_paths, help=input_help
            )
        job_parser.add_argument(
            "-o", "--output", required=handler is not _validate, help="folder to write"
        )
        job_parser.add_argument(
            "-m", "--master", help="Spark master (default: that of spark-submit)"
        )
        job_parser.add_argument("-n", "--name", help="application name")
        job_parser.set_defaults(run=handler)
        return job_parser

    add_job(
        _validate,
        "validate",
        "simple",
        summary="count errors; with -o, write valid records",
    )
    add_job(
        _report,
        "report",
        "spark",
        summary="write each state's two highest ranks as CSV",
    )
    sort_parser = add_job(
        _sort, "sort", "top-n", summary="write each state's largest records as text"
    )
    sort_parser.add_argument(
        "-p", "--partitions", type=_positive_int, default=1, help="most files to write"
    )
    sort_parser.add_argument(
        "-t", "--top-count", type=_positive_int, default=TOP_COUNT, help="list length"
    )
    add_job(
        _load,
        "load",
        summary="validate the files that are not loaded yet into a stored table",
    )
    query_parser = add_job(
        _query, "query", summary="write a query over a folder of tables as Parquet"
    )
    query_parser.add_argument(
        "query", type=_resolve_builtin_query, help="such as reports.state_summary"
    )
    return parser


def _resolve_builtin_query(text: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, name = text.partition(".")
    with suppress(ModuleNotFoundError, AttributeError, TypeError):
        query = getattr(import_module(f"tallyrank.plans.{module}"), name)
        signature = inspect.signature(query)
        if (
            list(signature.parameters) == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        ):
            return query
    raise argparse.ArgumentTypeError(f"tallyrank.plans has no query {text!r}")


def _parse_input_paths(text: str) -> list[str]:
    """Split comma-separated paths, ignoring commas inside glob braces."""
    paths = re.split(r",(?![^{]*\})", text)
    if not all(paths):
        raise argparse.ArgumentTypeError(f"{text!r} lists an empty path")
    return paths


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)
