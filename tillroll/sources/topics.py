"""Topics of keyed messages, backed by Kafka or by a folder when no broker is available.

Both implementations return rows with ``schemas.MESSAGE_SCHEMA`` and publish DataFrames with
``msg_key`` and ``msg_value`` columns.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import MESSAGE_SCHEMA
from tillroll.sources.filesystem import Folder

_DELIVERY_PREFIX = "published-"

# monotonically_increasing_id() reserves this many IDs per partition.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's connector, e.g. ``maxOffsetsPerTrigger``."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the connector options for consuming the topic from its earliest offset."""
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for producing to the topic."""
        return {"topic": self.name, **self._connection()}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""
        return from_kafka(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Publish with at-least-once delivery. Retries of a ``batch_id`` are not deduplicated."""
        to_kafka(messages).write.format("kafka").options(**self.writer_options()).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic emulated by a folder of Parquet message files.

    Messages captured from a broker keep their partition and offset. Messages published here are
    assigned their Spark partition ID and increasing offsets, which preserves row order.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the oldest file."""
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Publish a batch of messages atomically, unless ``batch_id`` is already published.

        Batch IDs are increasing and default to the next one. Concurrent writers are not supported.
        """
        topic = Folder(messages.sparkSession, self.path)
        if batch_id is None:
            published_ids = (
                int(name.removeprefix(_DELIVERY_PREFIX))
                for name in topic.find(f"{_DELIVERY_PREFIX}*")
            )
            batch_id = max(published_ids, default=-1) + 1
        if not topic.find(f"{_DELIVERY_PREFIX}{batch_id}"):
            staging_dir = topic.child(f"_{uuid.uuid4().hex}")
            _with_message_metadata(messages, batch_id).write.parquet(staging_dir.path)
            staging_dir.move_to(topic.child(f"{_DELIVERY_PREFIX}{batch_id}"))


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Open a topic from ``kafka://host:port[,host:port]/topic[?option=value]`` or a folder path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, not '{address}'")
    return KafkaTopic(url.netloc, name, dict(parse_qsl(url.query)))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``MESSAGE_SCHEMA``."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka connector's ``key`` and ``value`` columns."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def _with_message_metadata(messages: DataFrame, batch_id: int) -> DataFrame:
    row_in_partition = F.monotonically_increasing_id() % _ROWS_PER_TASK
    return messages.select(
        F.spark_partition_id().cast("bigint").alias("partition_id"),
        (batch_id * _ROWS_PER_TASK + row_in_partition).alias("msg_offset"),
        F.current_timestamp().alias("arrived_at"),
        F.col("msg_key").cast("binary"),
        F.col("msg_value").cast("binary"),
    )
