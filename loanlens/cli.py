"""Command-line interface: run the batch job, report on its outputs, run a query, or stream from a landing directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans.catalog import discover_queries
from loanlens.plans.common import load_book
from loanlens.plans.job import STAGES, SUMMARY, JobOptions, run_job
from loanlens.plans.stored_run import REPORTS, StoredRun
from loanlens.schemas import TRANSACTIONS
from loanlens.sources.deliveries import read_delivery_stream
from loanlens.sources.landing import read_feed_stream
from loanlens.sources.parquet_files import store_parquet
from loanlens.streaming.delinquency import DelinquencyAlertsJob, MonthlyTotalsJob
from loanlens.streaming.facilities import LiveScoresJob, LiveSnapshotsJob
from loanlens.streaming.intake import FeedValidationJob, FileIngestJob, IntakeMonitorJob
from loanlens.streaming.job import StreamingJob

STANDALONE_STREAMS = {
    "files": FileIngestJob,
    "intake": IntakeMonitorJob,
    "monthly": MonthlyTotalsJob,
    "alerts": DelinquencyAlertsJob,
}
BOOK_STREAMS = ("validation", "snapshots", "scores")
SAVE_HELP = "overwrite a Parquet folder instead of printing the first rows"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is _handle_query and arguments.output_dir:
        if (
            "output_dir"
            not in inspect.signature(discover_queries()[arguments.name]).parameters
        ):
            parser.error(
                f"{arguments.name} stores no tables; use --save for its result"
            )
    if arguments.command is _handle_stream:
        if arguments.stream in BOOK_STREAMS and not arguments.book:
            parser.error(f"the {arguments.stream} stream needs --book")
        if arguments.stream == "scores" and not arguments.model:
            parser.error("the scores stream needs --model")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanlens").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanlens", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    job = subparsers.add_parser(
        "job", help="validate, score and summarize a book of three CSV files"
    )
    job.add_argument("input_dir")
    job.add_argument("output_dir")
    job.add_argument(
        "--whole-book",
        action="store_true",
        help="score every facility, not only the held-out ones",
    )
    job.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted cells",
    )
    job.add_argument(
        "--any-header",
        action="store_true",
        help="bind columns by position whatever the headers say",
    )
    model_group = job.add_mutually_exclusive_group()
    model_group.add_argument(
        "--save-model",
        metavar="FOLDER",
        help="keep the fitted forest for later runs and streams",
    )
    model_group.add_argument(
        "--model",
        metavar="FOLDER",
        help="score with a saved forest instead of fitting one",
    )
    job.add_argument(
        "--stop-after", choices=STAGES, default=SUMMARY, help="the last output to write"
    )
    job.add_argument(
        "--resume",
        action="store_true",
        help="keep quarantines and features that are still up to date",
    )
    job.set_defaults(command=_handle_job)

    report = subparsers.add_parser(
        "report", help="report on the stored outputs of a finished job"
    )
    report.add_argument("name", choices=REPORTS)
    report.add_argument("run_dir", help="the job's output folder")
    report.add_argument("--save", metavar="FOLDER", help=SAVE_HELP)
    report.set_defaults(command=_handle_report)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_handle_list
    )

    query = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output-dir",
        metavar="FOLDER",
        help="where a query that stores tables keeps them",
    )
    query.add_argument("--save", metavar="FOLDER", help=SAVE_HELP)
    query.set_defaults(command=_handle_query)

    follow = subparsers.add_parser(
        "follow", help="keep a streaming job's tables current from a landing folder"
    )
    follow.add_argument("stream", choices=[*STANDALONE_STREAMS, *BOOK_STREAMS])
    follow.add_argument("landing_dir")
    follow.add_argument("output_dir", help="holds the job's tables and its progress")
    follow.add_argument(
        "--book", metavar="DATA_DIR", help="the Parquet book that the feed continues"
    )
    follow.add_argument("--model", metavar="FOLDER", help="a saved model")
    follow.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of about this size"
    )
    follow.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    follow.set_defaults(command=_handle_stream)
    return parser


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    spark_conf = {
        "spark.ui.enabled": "false",
        **dict(setting.partition("=")[::2] for setting in arguments.conf),
    }
    return SparkSession.builder.appName("loanlens").config(map=spark_conf).getOrCreate()


def _handle_job(arguments: argparse.Namespace) -> None:
    options = JobOptions(
        check_header=not arguments.any_header,
        multi_line=arguments.multi_line,
        whole_book=arguments.whole_book,
        save_model_to=arguments.save_model,
        load_model_from=arguments.model,
        stop_after=arguments.stop_after,
        resume=arguments.resume,
    )
    run_job(
        _get_spark_session(arguments),
        arguments.input_dir,
        arguments.output_dir,
        options,
    )


def _handle_list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _handle_query(arguments: argparse.Namespace) -> None:
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    _save_or_show(
        discover_queries()[arguments.name](
            _get_spark_session(arguments), arguments.data_dir, **options
        ),
        arguments,
    )


def _handle_report(arguments: argparse.Namespace) -> None:
    _save_or_show(
        StoredRun(_get_spark_session(arguments), arguments.run_dir).report(
            arguments.name
        ),
        arguments,
    )


def _save_or_show(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        store_parquet(result_df, arguments.save)
    else:
        result_df.show(truncate=False)


def _handle_stream(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session(arguments)
    job = _build_streaming_job(spark, arguments)
    if arguments.stream == "files":
        stream = read_delivery_stream(
            spark, arguments.landing_dir, TRANSACTIONS, arguments.batch_bytes
        )
    else:
        stream = read_feed_stream(spark, arguments.landing_dir, arguments.batch_bytes)
    if arguments.once:
        job.catch_up(stream)
    else:
        job.start(stream).awaitTermination()


def _build_streaming_job(
    spark: SparkSession, arguments: argparse.Namespace
) -> StreamingJob:
    if arguments.stream in STANDALONE_STREAMS:
        return STANDALONE_STREAMS[arguments.stream](spark, arguments.output_dir)

    book = load_book(spark, arguments.book)
    if arguments.stream == "validation":
        return FeedValidationJob(spark, arguments.output_dir, book.accounts)
    if arguments.stream == "snapshots":
        job = LiveSnapshotsJob(spark, arguments.output_dir, book.accounts)
    else:
        job = LiveScoresJob(spark, arguments.output_dir, book.accounts, arguments.model)
    job.start_from(book.positions)
    return job
