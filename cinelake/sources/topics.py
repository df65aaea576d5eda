"""Message topics backed by Kafka or a Parquet directory.

Both use `schemas.MESSAGE_SCHEMA`: `msg_offset`, `sent_at` and binary `key` and `value`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from cinelake.schemas import MESSAGE_SCHEMA
from cinelake.session import default_parallelism
from cinelake.sources.tables import stream_parquet

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 2**16


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. `batch_size` limits the number of files per micro-batch.

    Write to a directory either with `send` or from a single stream. A stream records its committed
    files in a metadata log, and readers then see only those files.
    """

    path: str
    batch_size: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.batch_size)

    def send(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        messages.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends messages with exactly-once semantics."""
        stream_writer = messages.select(*MESSAGE_SCHEMA.names).writeStream
        return stream_writer.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `batch_size` limits the number of messages per micro-batch.

    Requires the `spark-sql-kafka-0-10` connector; `options` are passed through to it.
    """

    servers: str
    name: str
    batch_size: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, from the earliest offset unless overridden in `options`."""
        # Without minPartitions, a single-partition topic would be parsed by a single task.
        reader = spark.readStream.format("kafka").options(
            startingOffsets="earliest", minPartitions=default_parallelism(spark)
        )
        if self.batch_size:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_size)
        return kafka_messages(
            reader.options(subscribe=self.name, **self._connection()).load()
        )

    def send(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        writer = messages.select("key", "value").write.format("kafka").mode("append")
        writer.options(topic=self.name, **self._connection()).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends messages with at-least-once semantics."""
        stream_writer = messages.select("key", "value").writeStream.format("kafka")
        return stream_writer.options(topic=self.name, **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def kafka_messages(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `MESSAGE_SCHEMA` rows.

    Kafka guarantees ordering only within a partition. Jobs that depend on arrival order, such as
    vote change detection, need all messages for a movie in the same partition.
    """
    # Offsets repeat across partitions, so derive a unique one that preserves per-partition order.
    unique_offset = col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")
    return records.select(unique_offset, "timestamp", "key", "value").toDF(
        *MESSAGE_SCHEMA.names
    )


def open_topic(
    location: str,
    batch_size: int | None = None,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, otherwise a `FolderTopic`."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location, batch_size)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, got {location!r}.")
    return KafkaTopic(servers, name, batch_size, options or {})
