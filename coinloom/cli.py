"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.draws import DEFAULT_SEED
from coinloom.operators.layout import DEFAULT_PARTITIONS
from coinloom.operators.rows import PREVIEW_ROWS, sort_desc
from coinloom.plans.reports.market import (
    RANKED_ANALYSES,
    Report,
    run_cached_report,
    run_report,
)
from coinloom.plans.synthetic.chain import run_synthetic_pipeline
from coinloom.plans.synthetic.generator import generate_dataset
from coinloom.plans.synthetic.universe import Universe
from coinloom.registry import Job, get_all_jobs
from coinloom.session import build_session
from coinloom.sources.tables import read_lists
from coinloom.sources.workspace import make_unique_path, scratch_scope

DEFAULT_ROWS = 100_000

# Job-specific options, accepted in addition to the data directory.
_JOB_OPTIONS = {
    "output": (str, "folder for what the job publishes; a stream resumes from it"),
    "seed": (int, "seed of a sample or of generated data"),
    "rows": (int, "number of rows to generate"),
    "rows_per_file": (int, "most rows in one CSV file"),
    "files": (int, "number of evenly filled files"),
    "partitions": (int, "number of evenly filled partitions"),
    "test_from": (
        date.fromisoformat,
        "first day that a model is tested on, and not trained on",
    ),
    "first_batch": (
        date.fromisoformat,
        "month of the first edition to store; earlier ones stay",
    ),
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("coinloom").setLevel(logging.INFO)
    with scratch_scope():
        arguments.command(arguments)


def _cmd_generate(arguments: argparse.Namespace) -> None:
    """Write a reproducible synthetic dataset as CSV."""
    spark = build_session()
    universe = _load_universe(spark, arguments.lists)
    generate_dataset(spark, arguments.rows, arguments.output, arguments.seed, universe)


def _cmd_report(arguments: argparse.Namespace) -> None:
    """Run the five rounded analyses on a CSV dataset and publish the price ranking."""
    _show_report(
        run_report(
            build_session(),
            arguments.input,
            arguments.output,
            **_get_read_options(arguments),
        )
    )


def _cmd_cached_report(arguments: argparse.Namespace) -> None:
    """Run the five unrounded analyses on a cached dataset and publish the mean prices."""
    paths = arguments.input, arguments.output
    report = run_cached_report(
        build_session(), *paths, arguments.partitions, **_get_read_options(arguments)
    )
    _show_report(report)


def _cmd_chain(arguments: argparse.Namespace) -> None:
    """Generate a dataset, report on it, and compare each metric with its theoretical value."""
    spark = build_session()
    universe = _load_universe(spark, arguments.lists)
    _show_preview(
        run_synthetic_pipeline(
            spark, arguments.rows, arguments.output, arguments.seed, universe
        )
    )


def _cmd_jobs(_: argparse.Namespace) -> None:
    """List the jobs that run on a directory of market tables."""
    for name, job in get_all_jobs().items():
        print(f"{name:27}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Run one job on a directory of market tables."""
    job = get_all_jobs()[arguments.job]
    options = _get_job_options(job, arguments)
    spark = build_session(arguments.job)
    if "output" in inspect.signature(job).parameters:
        output_path = options.setdefault(
            "output", make_unique_path(spark, arguments.job)
        )
        log.info("Publishing below %s", output_path)
    result_df = job(spark, arguments.data, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
        result_df = spark.read.parquet(arguments.save)
    _show_preview(result_df)


def _get_job_options(job: Job, arguments: argparse.Namespace) -> dict[str, object]:
    """Return the provided job options, or exit if the job does not accept one of them."""
    options = {
        name: getattr(arguments, name) for name in _JOB_OPTIONS if name in arguments
    }
    for name in sorted(options.keys() - inspect.signature(job).parameters.keys()):
        hint = "; use --save to keep its result" if name == "output" else ""
        raise SystemExit(f"{arguments.job} does not take {_format_flag(name)}{hint}.")
    return options


def _format_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _load_universe(spark: SparkSession, lists_dir: str | None) -> Universe:
    return (
        Universe.of(read_lists(spark, lists_dir))
        if lists_dir
        else Universe.default(spark)
    )


def _get_read_options(arguments: argparse.Namespace) -> dict[str, bool]:
    multiline_option = {"multiline": False} if arguments.single_line else {}
    return {"infer_types": not arguments.declared_types, **multiline_option}


def _show_report(report: Report) -> None:
    value = F.expr("format_number(value, '#,##0.########')").alias("value")
    for analysis in RANKED_ANALYSES:
        ranking_df = sort_desc(report.section(analysis), "value", "item")
        _show_preview(ranking_df.select("item", "metric", value))
    summary_df = report.figures.filter(~F.col("analysis").isin(*RANKED_ANALYSES))
    _show_preview(
        summary_df.orderBy("analysis", "metric").select("analysis", "metric", value)
    )


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coinloom", description="Crypto-market analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    for cmd_parser in (
        add_command("generate", _cmd_generate),
        add_command("chain", _cmd_chain),
    ):
        cmd_parser.add_argument("--rows", type=int, default=DEFAULT_ROWS)
        cmd_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
        cmd_parser.add_argument(
            "--lists", help="data folder with the names to draw from"
        )
        cmd_parser.add_argument(
            "--output", required=True, help="folder below which to write"
        )

    report_parser = add_command("report", _cmd_report)
    cached_parser = add_command("cached-report", _cmd_cached_report)
    cached_parser.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)
    for cmd_parser in (report_parser, cached_parser):
        cmd_parser.add_argument(
            "--input", required=True, help="CSV file or folder, with headers"
        )
        cmd_parser.add_argument(
            "--output", required=True, help="folder for avg_price_by_crypto"
        )
        cmd_parser.add_argument(
            "--declared-types",
            action="store_true",
            help="skip the pass that infers the types",
        )
        cmd_parser.add_argument(
            "--single-line",
            action="store_true",
            help="skip the pass that looks for line breaks inside values",
        )

    add_command("jobs", _cmd_jobs)
    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the tables as <name>.parquet"
    )
    run_parser.add_argument(
        "--save", help="new folder in which to store the job's result as Parquet"
    )
    for name, (arg_type, help_text) in _JOB_OPTIONS.items():
        run_parser.add_argument(
            _format_flag(name), type=arg_type, default=argparse.SUPPRESS, help=help_text
        )
    return parser
