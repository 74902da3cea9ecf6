"""The change topic. Producers publish batches with `key` and `payload` columns; consumers read `schemas.MESSAGE`."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, shiftleft

from orderwake.operators.ordered import with_running_aggregates, sum_before
from orderwake.schemas import MESSAGE, TEXT, build_struct
from orderwake.sources.files import stream_files
from orderwake.sources.filesystem import HadoopPath

KEYED_MESSAGE = build_struct(MESSAGE, key=TEXT)

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16
_ROW_POSITION_BITS = 36
_BATCH_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream the messages from the earliest offset."""

    def create(self) -> None:
        """Ensure the topic is readable, even before anything is published."""

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish a materialized batch. Messages with the same key are ordered by the columns before `payload`."""


class FolderTopic:
    """A Parquet folder that emulates a single-producer topic. Each message is published exactly once.

    An offset holds the batch ID in its high bits and the position within the batch in its low bits, so offsets
    are unique, increase in publish order, and are stable across replays.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.folder = HadoopPath(spark, path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(KEYED_MESSAGE).parquet(
            self.folder.uri, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        return stream_files(
            self._spark, self.folder.uri, KEYED_MESSAGE, recursiveFileLookup=True
        )

    def create(self) -> None:
        self.folder.make_folder()

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id:08d}"
        if not (self.folder / batch_name).exists():
            indexed_df = with_running_aggregates(
                messages_df, [], messages_df.columns[:-1], _place=sum_before(lit(1))
            )
            metadata_cols = {
                "msg_offset": col("_place") + (batch_id << _ROW_POSITION_BITS),
                "published_at": current_timestamp(),
            }
            self.folder.publish(
                batch_name,
                indexed_df.withColumns(metadata_cols)
                .select(*KEYED_MESSAGE.names)
                .write.parquet,
            )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Delivery is at least once: replayed batches are republished."""

    spark: SparkSession
    servers: str
    name: str

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def stream(self) -> DataFrame:
        batch_size = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        records_df = self.spark.readStream.load(
            format="kafka", maxOffsetsPerTrigger=batch_size, **self.read_options
        )
        return from_kafka_records(records_df)

    def create(self) -> None:
        """Do nothing, as the broker creates topics automatically."""

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        # Kafka preserves per-key ordering only if a single producer sends all messages for that key.
        sorted_df = messages_df.repartition("key").sortWithinPartitions(
            *messages_df.columns[:-1]
        )
        sorted_df.select("key", col("payload").alias("value")).write.save(
            format="kafka", **self.write_options
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    The partition is packed into the offset's low bits. This makes offsets unique and preserves arrival order
    per document, since a document's messages share a key and therefore a partition.
    """
    return records_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_offset"),
        col("timestamp").alias("published_at"),
        col("value").cast("string").alias("payload"),
        col("key").cast("string").alias("key"),
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for any other address."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, not {address!r}")
    return KafkaTopic(spark, servers, name)
