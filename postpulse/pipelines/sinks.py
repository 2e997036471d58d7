"""Output sinks for the collector's scored events."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import posts
from postpulse.operators.events import scored_event_json
from postpulse.sources.archive import Archive
from postpulse.sources.daily_files import DailyFiles
from postpulse.sources.database import PostsDatabase
from postpulse.sources.journal import KeyedTable
from postpulse.sources.stores import posts_table
from postpulse.sources.topic import Topic


class Sink(Protocol):
    """A destination for events."""

    def reject_reason(self) -> Column:
        """Return a column with the reason this sink rejects an event, or null if the event is valid."""
        return F.lit(None).cast("string")

    def write(self, events: DataFrame, label: str) -> None:
        """Write valid events to the sink. The same batch may be redelivered after a crash."""

    def read(self) -> DataFrame:
        """Read the sink's full contents in its native schema."""


@dataclass
class TableSink(Sink):
    """Upserts flattened events into a Parquet table or a database."""

    table: KeyedTable | PostsDatabase

    def reject_reason(self) -> Column:
        return posts.reject_reason()

    def write(self, events: DataFrame, label: str) -> None:
        rows = posts.flatten(events, scored_event_json())
        self.table.upsert(posts.merge_accepted_posts(rows), label)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass
class ArchiveSink(Sink):
    """Appends every event to the archive, including those that failed scoring, which a backfill can rescore."""

    archive: Archive | DailyFiles

    def write(self, events: DataFrame, label: str) -> None:
        self.archive.append(events, scored_event_json("seq"), label)

    def read(self) -> DataFrame:
        return self.archive.events()


@dataclass
class TopicSink(Sink):
    """Publishes every event as JSON, keyed by its id."""

    topic: Topic

    def write(self, events: DataFrame, label: str) -> None:
        self.topic.publish(
            events, F.coalesce("id", F.lit("")), scored_event_json("seq"), label
        )

    def read(self) -> DataFrame:
        return self.topic.read()


SINKS = {
    "table": (TableSink, posts_table),
    "database": (TableSink, PostsDatabase),
    "archive": (ArchiveSink, Archive),
    "files": (ArchiveSink, DailyFiles),
    "topic": (TopicSink, Topic),
}


def open_sink(spark: SparkSession, kind: str, **options) -> Sink:
    """Create the sink registered as ``kind`` in ``SINKS``, passing ``options`` to its underlying store."""
    if kind not in SINKS:
        raise ValueError(f"Unknown sink {kind!r}; choose from {', '.join(SINKS)}.")
    sink_cls, store_factory = SINKS[kind]
    return sink_cls(store_factory(spark, **options))
