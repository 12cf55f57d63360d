"""Command-line interface."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from phenoloom.functions.sampling import DEFAULT_SPLIT, Split
from phenoloom.learning.specs import UNPENALIZED, Settings
from phenoloom.operators.report import REPORTED_WEIGHTS
from phenoloom.plans import (
    anchors,
    cohorts,
    examples,
    feature_analysis,
    features,
    ingest,
    learning,
    scoring,
    streams,
)
from phenoloom.session import build_session
from phenoloom.sources.csv_files import CsvOptions
from phenoloom.sources.dictionary import read_dictionary
from phenoloom.sources.exports import report_lines_path
from phenoloom.workflow import ReportJob, TunedJob

_JOB_MODULES = (
    ingest,
    features,
    feature_analysis,
    anchors,
    cohorts,
    examples,
    learning,
    scoring,
    streams,
)
_JOB_OPTIONS = {
    "output_dir": "where the job keeps the files that it writes",
    "phenotype": "the exact name, for a job about one phenotype",
    "models_dir": "a folder of saved models, to predict with in place of the imported ones",
    "dictionary_path": "a dictionary file to check in place of the folder's anchors table",
}


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (
        FileExistsError,
        FileNotFoundError,
        ValueError,
        SparkRuntimeException,
    ) as error:
        print(f"phenoloom: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="phenoloom", description="Learn phenotypes from anchors on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    learn = subparsers.add_parser("learn", help="learn phenotypes and write the report")
    source_group = learn.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--csv", metavar="DIR", help="the folder of the four clinical CSV files"
    )
    source_group.add_argument(
        "--text-store", metavar="PATH", help="existing patient$feature$value lines"
    )
    learn.add_argument(
        "--dictionary",
        required=True,
        metavar="FILE",
        help="anchors as CSV, JSON or Parquet",
    )
    learn.add_argument(
        "--output", required=True, metavar="DIR", help="the report goes to DIR/report"
    )
    learn.add_argument(
        "--store", metavar="DIR", help="the feature store; by default OUTPUT/features"
    )
    learn.add_argument(
        "--refresh",
        action="store_true",
        help="rebuild the feature store even if complete",
    )
    learn.add_argument(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    learn.add_argument(
        "--quarantine",
        action="store_true",
        help="set damaged CSV records aside instead of failing",
    )
    learn.add_argument(
        "--tuned",
        action="store_true",
        help="cross-validate the penalty; keep labels and models too",
    )
    learn.add_argument(
        "--phenotype", help="learn only the phenotype with exactly this name"
    )
    learn.add_argument("--seed", type=int, default=DEFAULT_SPLIT.seed)
    learn.add_argument("--test-percent", type=int, default=DEFAULT_SPLIT.test_percent)
    learn.add_argument(
        "--reg-param", type=float, default=UNPENALIZED.reg_param, help="the L2 penalty"
    )
    learn.add_argument("--intercept", action="store_true", help="fit an intercept")
    learn.add_argument("--max-iter", type=int, default=UNPENALIZED.max_iter)
    learn.add_argument(
        "--top",
        type=int,
        default=REPORTED_WEIGHTS,
        help="weights to report per phenotype",
    )
    learn.set_defaults(command=_learn)

    run = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of Parquet or CSV tables"
    )
    run.add_argument(
        "job",
        choices=get_available_jobs(),
        metavar="JOB",
        help="one of those that 'jobs' lists",
    )
    run.add_argument("--data", required=True, metavar="DIR")
    run.add_argument(
        "--result",
        metavar="DIR",
        help="write the result as Parquet instead of showing it",
    )
    for option, help_text in _JOB_OPTIONS.items():
        run.add_argument(f"--{option.replace('_', '-')}", help=help_text)
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _learn(arguments: argparse.Namespace) -> None:
    output_dir = arguments.output.rstrip("/")
    spark = build_session(arguments.master)
    settings = Settings(arguments.reg_param, arguments.intercept, arguments.max_iter)
    if arguments.tuned and settings != UNPENALIZED:
        raise ValueError(
            "--tuned chooses the model itself, and takes no --reg-param, --intercept or --max-iter"
        )
    job = (TunedJob if arguments.tuned else ReportJob)(
        read_dictionary(spark, arguments.dictionary),
        output_dir,
        arguments.phenotype,
        Split(arguments.seed, arguments.test_percent),
        settings,
        arguments.top,
    )
    if arguments.csv:
        options = CsvOptions(
            arguments.multiline,
            f"{output_dir}/quarantine" if arguments.quarantine else None,
        )
        job.from_csv(arguments.csv, arguments.store, arguments.refresh, options)
    else:
        job.from_text_store(arguments.text_store)
    print(f"report written to {report_lines_path(spark, job.report_path)}")


def _run(arguments: argparse.Namespace) -> None:
    job = get_available_jobs()[arguments.job]
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if unsupported_options := options.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(
            f"{arguments.job} does not take {', '.join(sorted(unsupported_options))}"
        )
    result_df = job(build_session(arguments.master), arguments.data, **options)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(50, truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in get_available_jobs().items()
        )
    )
