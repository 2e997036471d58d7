"""A message topic of binary key-value records, backed by Kafka or a file-based fallback."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from postpulse import schemas
from postpulse.sources.journal import Journal


@dataclass
class Topic:
    """The topic ``name`` on the Kafka ``brokers``, or stored under ``folder`` if no brokers are set.

    The Kafka backend requires the ``spark-sql-kafka-0-10`` package and provides at-least-once delivery.
    The file backend writes each labelled batch exactly once.
    """

    spark: SparkSession
    name: str
    brokers: str | None = None
    acks: int | str = 1
    folder: str | None = None

    def __post_init__(self) -> None:
        if not self.brokers and not self.folder:
            raise ValueError("A topic needs brokers, or a folder to stand in for them.")

    def publish(
        self, df: DataFrame, key: Column, value: Column, label: str | None = None
    ) -> None:
        """Publish one record per row, encoding the ``key`` and ``value`` string columns as UTF-8."""
        records_df = df.select(
            key.cast("binary").alias("key"), value.cast("binary").alias("value")
        )
        if self.brokers:
            options = {
                "kafka.bootstrap.servers": self.brokers,
                "kafka.acks": str(self.acks),
                "topic": self.name,
            }
            records_df.write.save(format="kafka", mode="append", **options)
        else:
            self._stand_in().append(records_df, label)

    def read(self) -> DataFrame:
        """Read all records, decoded into ``record_key`` and ``record_value``."""
        if self.brokers:
            options = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.name}
            records_df = self.spark.read.load(format="kafka", **options)
        else:
            records_df = self._stand_in().read()
        return records_df.selectExpr(
            "string(key) AS record_key", "string(value) AS record_value"
        )

    def _stand_in(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/{self.name}", schemas.RECORDS)
