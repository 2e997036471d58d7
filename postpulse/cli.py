"""The command line: run a ready-made job on a data folder, or run the pipeline on live folders."""

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
import threading
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.functions.text import CleaningOptions
from postpulse.models.classifier import EmotionClassifier
from postpulse.models.lexicon import LexiconScorer
from postpulse.models.outside import HttpModelClient, ModelScorer
from postpulse.models.scoring import Scorer
from postpulse.operators import (
    archived,
    dashboard,
    duplicates,
    listings,
    logs,
    throughput,
)
from postpulse.pipelines import purge as purging
from postpulse.pipelines.backfill import FAILED_LINES_SCHEMA, Backfill
from postpulse.pipelines.collector import (
    Collector,
    open_outcomes_table,
    open_rejected_table,
)
from postpulse.pipelines.sinks import SINKS, open_sink
from postpulse.plans import catalog
from postpulse.runtime import build_session
from postpulse.sources import archive, landing, text_files
from postpulse.sources.database import PostsDatabase
from postpulse.sources.journal import Journal
from postpulse.sources.stores import PostsTable, posts_table
from postpulse.sources.topic import Topic
from postpulse.streaming import ingestion
from postpulse.streaming.ledger import FileLedger
from postpulse.streaming.live_views import ScheduledDashboard
from postpulse.streaming.tail import ArchiveTail


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(_format_job_description(args.job) if args.job else _format_job_list())
        return
    logging.Formatter.converter = time.gmtime
    logging.basicConfig(
        format="[%(asctime)s] [%(levelname)s] %(message)s", datefmt="%Y-%m-%d %H:%M:%S"
    )
    logging.getLogger("postpulse").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=60)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a data folder."""
    return catalog.jobs()[args.job](spark, args.data_dir, **dict(args.options))


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, deduplicate and score the poll results that land in a folder, and deliver them to a sink."""
    steps = {
        step.name: getattr(args, step.name)
        for step in dataclasses.fields(CleaningOptions)
    }
    collector = Collector(
        spark,
        args.state,
        open_sink(spark, args.sink, **dict(args.options)),
        _build_scorer(spark, args),
        subreddits=args.subreddits
        and listings.subreddits_from_names(spark, args.subreddits),
        cleaning=CleaningOptions(**steps),
        known_keys=args.key_caches
        and duplicates.distinct_cached_keys(
            landing.read_key_caches(spark, args.key_caches)
        ),
        query=args.query,
    )
    submissions = landing.read_submissions_stream(
        spark, args.landing, **_batch_limit_options(args)
    )
    _run_file_stream(args, args.landing, ingestion.collect, submissions, collector)
    print(json.dumps(collector.counts().asDict() | collector.key_counts().asDict()))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the archive files that were not loaded before into the posts table."""
    failed = Journal(spark, f"{args.state}/failed", FAILED_LINES_SCHEMA)
    loader = Backfill(
        _open_posts_store(spark, args.posts), failed, _build_scorer(spark, args)
    )
    lines = text_files.read_text_stream(
        spark, args.archive, archive.DATA_FILES, **_batch_limit_options(args)
    )
    _run_file_stream(args, args.archive, ingestion.backfill, lines, loader)


def retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score and load the posts that a collector had to set aside because their scoring failed."""
    failed = Journal(spark, f"{args.state}/failed_again", FAILED_LINES_SCHEMA)
    Backfill(
        _open_posts_store(spark, args.posts), failed, _build_scorer(spark, args)
    ).retry(open_rejected_table(spark, args.state).read())


def relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forward the archive files that were not forwarded before to a topic."""
    skipped = Journal(spark, f"{args.state}/skipped", ingestion.SKIPPED_LINES_SCHEMA)
    topic = Topic(spark, args.topic, args.brokers, args.acks, args.folder)
    lines = text_files.read_text_stream(
        spark, args.archive, archive.DATA_FILES, **_batch_limit_options(args)
    )
    _run_file_stream(args, args.archive, ingestion.relay, lines, topic, skipped)


def tail(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the lines that growing archive files have gained since the last time."""
    follower = ArchiveTail(spark, args.archive, args.state)
    follower.poll()
    while args.every_sec:
        time.sleep(args.every_sec)
        follower.poll()
    return follower.lines.last_append()


def purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take the posts that the latest polls show as removed out of the posts table and the archive."""
    removed = purging.removed_posts(
        landing.read_submissions(spark, args.landing), args.markers
    )
    return purging.purge(
        removed, posts_table(spark, args.posts), archive.Archive(spark, args.archive)
    )


def day(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read one day's events from an archive."""
    return archived.parse_served_events(
        archive.Archive(spark, args.archive).lines(args.date)
    )


def panels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the dashboard's panels from a posts table."""
    return dashboard.panels(
        _open_posts_store(spark, args.posts).outermost(args.size, [args.order]),
        args.size,
        args.order,
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the dashboard's panels in both sort orders, once or on a timer beside a running collector."""
    view = ScheduledDashboard(
        args.panels, _open_posts_store(spark, args.posts), args.size
    )
    if args.every_sec:
        view.run(args.every_sec, threading.Event())
    view.refresh()
    return view.panels.read()


def metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarise each run of a collector from the outcomes that it recorded."""
    return throughput.run_summaries(
        open_outcomes_table(spark, args.state).read()
    ).orderBy("run_id", ascending=False)


def status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show each day's collector counters and archive size, from a log folder and an archive."""
    log_lines = text_files.with_line_numbers(
        text_files.read_text(spark, args.logs, "*.log")
    )
    days = logs.build_daily_status(
        log_lines, text_files.list_files(spark, args.archive), archive.DATA_SUFFIXES
    )
    return days.orderBy("status_day", ascending=False)


def _format_job_list() -> str:
    lines = []
    for area in catalog.AREAS:
        lines.append(area)
        lines += (
            f"  {name:34}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in catalog.jobs_of(area).items()
        )
    return "\n".join(lines)


def _format_job_description(name: str) -> str:
    job = catalog.jobs()[name]
    parameters = inspect.signature(job).parameters.values()
    options = [
        f"{option.name}={option.default!r}"
        for option in parameters
        if option.default is not option.empty
    ]
    return f"{' '.join([name, 'DATA_DIR', *options])}\n\n{inspect.getdoc(job)}"


def _run_file_stream(
    args: argparse.Namespace,
    root: str,
    start: Callable,
    stream: DataFrame,
    *targets: object,
) -> None:
    """Run a stream over the files under ``root``, with a warning whenever one has grown after it was read."""
    ledger = FileLedger(stream.sparkSession, f"{args.state}/files", root)
    ledger.warn()
    start(
        stream, f"{args.state}/checkpoint", *targets, args.every, ledger
    ).awaitTermination()


def _batch_limit_options(args: argparse.Namespace) -> dict[str, str]:
    return {"maxBytesPerTrigger": args.batch_size} if args.batch_size else {}


def _build_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.model_url:
        return ModelScorer(HttpModelClient(args.model_url), args.concurrency)
    if args.classifier:
        return EmotionClassifier.load(args.classifier)
    return LexiconScorer(spark.read.schema(schemas.LEXICON).parquet(args.lexicon))


def _open_posts_store(spark: SparkSession, location: str) -> PostsTable | PostsDatabase:
    return (
        PostsDatabase(spark, location)
        if location.startswith("jdbc:")
        else posts_table(spark, location)
    )


def _option(text: str) -> tuple[str, object]:
    """``name=value``; the value is JSON if it can be read as such, and text otherwise."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    shows = argparse.ArgumentParser(add_help=False)
    shows.add_argument("--rows", type=int, default=40, help="rows to print")
    shows.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet instead"
    )

    follows = argparse.ArgumentParser(add_help=False)
    follows.add_argument(
        "--state",
        required=True,
        metavar="FOLDER",
        help="progress that outlives a restart",
    )
    follows.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '60 seconds'; without it, stop when caught up",
    )
    follows.add_argument(
        "--batch-size",
        metavar="BYTES",
        help="work off a backlog in batches of at most this size",
    )

    repeats = argparse.ArgumentParser(add_help=False)
    repeats.add_argument(
        "--every-sec",
        type=float,
        metavar="SECONDS",
        help="repeat at this interval until stopped",
    )

    scores = argparse.ArgumentParser(add_help=False)
    scorer = scores.add_mutually_exclusive_group(required=True)
    scorer.add_argument("--model-url", metavar="URL", help="score with a hosted model")
    scorer.add_argument(
        "--classifier", metavar="FOLDER", help="score with a saved classifier"
    )
    scorer.add_argument(
        "--lexicon", metavar="PARQUET", help="score with a table of words"
    )
    scores.add_argument(
        "--concurrency", type=int, default=8, help="calls to the hosted model per task"
    )

    parser = argparse.ArgumentParser(prog="postpulse", description=__doc__)
    commands = parser.add_subparsers(required=True)
    command = commands.add_parser(
        "jobs", help="List the ready-made jobs, or describe one."
    )
    command.add_argument("job", nargs="?", choices=catalog.jobs(), metavar="job")
    command.set_defaults(command=None)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, parents=parents, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    command = add(run, shows)
    command.add_argument("job", choices=catalog.jobs(), metavar="job")
    command.add_argument("data_dir")
    command.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="name=value",
        help="parameters of the job",
    )

    command = add(collect, follows, scores)
    command.add_argument("landing", help="folder of JSON-lines poll results")
    command.add_argument("sink", choices=SINKS)
    command.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="name=value",
        help="parameters of the sink",
    )
    command.add_argument(
        "--subreddits", nargs="+", metavar="NAME", help="keep only these"
    )
    command.add_argument(
        "--key-caches", metavar="FOLDER", help="saved JSON key files to start from"
    )
    command.add_argument(
        "--query",
        default="",
        help="the search behind the polls, recorded in each event",
    )
    for step in dataclasses.fields(CleaningOptions):
        flag = f"--{step.name.replace('_', '-')}"
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=step.default
        )

    command = add(backfill, follows, scores)
    command.add_argument("archive")
    command.add_argument("posts", help="folder or JDBC URL of the posts table")

    command = add(retry, scores)
    command.add_argument("state", help="state folder of the collector")
    command.add_argument("posts", help="folder or JDBC URL of the posts table")

    command = add(relay, follows)
    command.add_argument("archive")
    command.add_argument("topic")
    destination = command.add_mutually_exclusive_group(required=True)
    destination.add_argument("--brokers", metavar="HOST:PORT,...")
    destination.add_argument("--folder", help="stands in for the brokers")
    command.add_argument("--acks", default="1", choices=["0", "1", "all"])

    command = add(tail, repeats, shows)
    command.add_argument("archive")
    command.add_argument(
        "--state",
        required=True,
        metavar="FOLDER",
        help="the lines so far, and each file's progress",
    )

    command = add(purge, shows)
    command.add_argument("landing", help="folder of JSON-lines poll results")
    command.add_argument("posts", help="folder of the posts table")
    command.add_argument("archive")
    command.add_argument(
        "--markers",
        nargs="+",
        default=purging.REMOVAL_MARKERS,
        help="bodies of removed posts",
    )

    command = add(day, shows)
    command.add_argument("archive")
    command.add_argument("date", type=datetime.date.fromisoformat)

    command = add(panels, shows)
    command.add_argument("posts", help="folder or JDBC URL of the posts table")
    command.add_argument("--size", type=int, default=dashboard.WINDOW_POSTS)
    command.add_argument("--order", choices=dashboard.SORT_ORDERS, default="desc")

    command = add(refresh, repeats, shows)
    command.add_argument("posts", help="folder or JDBC URL of the posts table")
    command.add_argument("panels", help="folder for the panels")
    command.add_argument("--size", type=int, default=dashboard.WINDOW_POSTS)

    command = add(metrics, shows)
    command.add_argument("state", help="state folder of the collector")

    command = add(status, shows)
    command.add_argument("logs")
    command.add_argument("archive")
    return parser
