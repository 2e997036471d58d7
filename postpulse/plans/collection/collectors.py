"""Helpers that configure and run a collector from the tables in a data directory."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from postpulse.functions.text import DEFAULT_CLEANING, CleaningOptions
from postpulse.models.lexicon import LexiconScorer
from postpulse.operators import listings
from postpulse.pipelines.collector import Collector
from postpulse.pipelines.sinks import open_sink
from postpulse.sources.tables import load, load_repartitioned, load_saved_keys
from postpulse.streaming import ingestion
from postpulse.streaming.replay import REPLAY_BATCHES, replay_as_stream

log = logging.getLogger(__name__)


def open_collector(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    as_stream: bool,
    sink: str = "table",
    subreddits: Sequence[str] | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
    **sink_options,
) -> Collector:
    """Create a collector with its state and sink under ``folder``. Outcomes are recorded only in streaming mode."""
    stored_posts = load(spark, data_dir, "stored_posts") if sink == "table" else None
    sink_defaults = {
        "table": {
            "path": f"{folder}/posts",
            "initial": stored_posts,
            "compact_after": REPLAY_BATCHES if as_stream else 1,
        },
        "archive": {"root": f"{folder}/archive"},
        "files": {"root": f"{folder}/files"},
        "topic": {"name": "posts", "folder": f"{folder}/topics"},
    }
    target = open_sink(spark, sink, **sink_defaults.get(sink, {}) | sink_options)
    if subreddits is None:
        watchlist = listings.enabled_subreddits(load(spark, data_dir, "watchlist"))
    else:
        watchlist = listings.subreddits_from_names(spark, subreddits)
    scorer = LexiconScorer(load(spark, data_dir, "emotion_lexicon"))
    known_keys = load_saved_keys(spark, data_dir)
    return Collector(
        spark,
        f"{folder}/state",
        target,
        scorer,
        watchlist,
        cleaning,
        known_keys,
        record_outcomes=as_stream,
    )


def replay_submissions(collector: Collector, data_dir: str, folder: str) -> None:
    """Stream all submissions through the collector in arrival order, restarting the stream between batches."""
    submissions = load_repartitioned(collector.spark, data_dir, "submissions")
    replay_as_stream(
        submissions, "seq", folder, partial(ingestion.collect, collector=collector)
    )
    log.info("Seen: %d ids and %d hashes", *collector.key_counts())
