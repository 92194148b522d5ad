"""Topics of keyed JSON messages, backed by Kafka or by a folder of Parquet files.

Both backends expose `msg_ts`, `msg_partition`, `msg_offset`, `msg_key` and `msg_value`.
*Message order* is defined by sorting on the first three columns.
"""

from __future__ import annotations

import json
import math
import posixpath
import time
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.schema import MESSAGE_COLUMNS, MESSAGE_ID, to_ddl
from tillstar.scratch import FAST_PARQUET_OPTIONS
from tillstar.sources import files
from tillstar.sources.tables import read_parquet_stream, table_path

# Kafka timestamps are in milliseconds and Spark cannot set them, so a header holds the send time.
_SENT_HEADER = "tillstar-sent-micros"
_COPY_FOLDER = "topic_copy"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_KAFKA_REQUEST_BYTES = 2**20
_KAFKA_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Messages larger than `max_message_bytes` are not sent."""

    path: str
    batch_files: int | None = None
    max_message_bytes: int | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> FolderTopic:
        return cls(table_path(data_dir, "sale_messages"))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(MESSAGE_COLUMNS)).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return read_parquet_stream(spark, self.path, MESSAGE_COLUMNS, self.batch_files)

    @property
    def unsent_path(self) -> str:
        """The path of the table of oversized records. Topic readers skip this folder."""
        return posixpath.join(self.path, "_unsent", "records")

    def in_batches(
        self, spark: SparkSession, min_batches: int, target: str
    ) -> FolderTopic:
        """Return a topic that a new load at `target` reads in at least `min_batches` batches.

        Batches read whole files, so if there are too few, the messages are first copied into
        smaller files under `target`. `for_load_at` returns that copy for later runs of the load.
        """
        topic, messages = self, self.read(spark)
        if len(messages.inputFiles()) < min_batches:
            topic = self._copied_to(
                spark, target, math.ceil(messages.count() / min_batches)
            )
        num_files = len(topic.read(spark).inputFiles())
        per_batch = min(
            math.ceil(num_files / min_batches), (num_files - 1) // (min_batches - 1)
        )
        return replace(topic, batch_files=max(per_batch, 1))

    def for_load_at(self, spark: SparkSession, target: str | None) -> FolderTopic:
        """Sync and return the topic's copy under `target`, or return this topic if it has none."""
        has_copy = target and files.exists(spark, posixpath.join(target, _COPY_FOLDER))
        return self._copied_to(spark, target) if has_copy else self

    def next_micros(self, spark: SparkSession) -> int:
        """Return the next send time: now, or just after the latest message, whichever is later."""
        latest_micros = self._highest(
            spark, f"timestampdiff(MICROSECOND, {_EPOCH}, msg_ts)"
        )
        return max(time.time_ns() // 1000, latest_micros + 1)

    def send(self, messages: DataFrame) -> None:
        """Append `msg_key` and `msg_value`, using `sent_micros` as the message timestamp.

        Each offset is the topic's next offset plus `position`. All messages go to partition 0,
        which is only a label here: every task still writes its own file.
        """
        first_offset = self._highest(messages.sparkSession, "msg_offset") + 1
        messages.selectExpr(
            f"{_micros_to_utc_sql('sent_micros')} AS msg_ts",
            "0 AS msg_partition",
            f"position + {first_offset} AS msg_offset",
            "msg_key",
            "msg_value",
        ).write.options(**FAST_PARQUET_OPTIONS).mode("append").parquet(self.path)

    def backlog(
        self, spark: SparkSession, query: StreamingQuery, num_consumed: int
    ) -> int | None:
        """Return the number of unread messages after `query` has read `num_consumed`."""
        return self.read(spark).count() - num_consumed

    def _highest(self, spark: SparkSession, expr: str) -> int:
        if not files.exists(spark, self.path) or not files.size_in_bytes(
            spark, self.path
        ):
            return -1
        return self.read(spark).selectExpr(f"coalesce(max({expr}), -1)").first()[0]

    def _copied_to(
        self, spark: SparkSession, target: str, rows_per_file: int = 0
    ) -> FolderTopic:
        topic_copy = replace(self, path=posixpath.join(target, _COPY_FOLDER))
        files.make_folder(spark, topic_copy.path)
        missing = self.read(spark).join(
            topic_copy.read(spark), list(MESSAGE_ID), "left_anti"
        )
        if not missing.isEmpty():
            writer = missing.write.options(
                **FAST_PARQUET_OPTIONS, maxRecordsPerFile=rows_per_file
            )
            writer.mode("append").parquet(topic_copy.path)
        return topic_copy


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector, which receives `options` unchanged.

    `partitions` is the topic's partition count. It is only required for writes, which use one
    task per partition.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_messages: int = 100_000_000
    partitions: int | None = None
    unsent_path: ClassVar[None] = None

    @property
    def max_message_bytes(self) -> int:
        max_request_bytes = int(
            self.options.get("kafka.max.request.size", _KAFKA_REQUEST_BYTES)
        )
        return max_request_bytes - _KAFKA_OVERHEAD_BYTES

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Split large Kafka partitions across multiple Spark tasks.
            "maxRecordsPerPartition": "100000",
            **self.options,
        }

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            maxOffsetsPerTrigger=self.batch_messages
        )
        return from_kafka(reader.options(**self.read_options).load())

    def for_load_at(self, spark: SparkSession, target: str | None) -> KafkaTopic:
        return self

    def next_micros(self, spark: SparkSession) -> int:
        return time.time_ns() // 1000

    def send(self, messages: DataFrame) -> None:
        """Send `msg_key` and `msg_value` in `sent_micros` order, with at-least-once delivery."""
        if self.partitions is None or self.partitions < 1:
            raise ValueError(
                "sending to Kafka needs the topic's partition count, as ?partitions=N"
            )
        records = to_kafka(messages, self.partitions)
        records.write.format("kafka").options(**self.write_options).save()

    def backlog(
        self, spark: SparkSession, query: StreamingQuery, num_consumed: int
    ) -> int | None:
        """Return the offset lag from the query's last progress report, or None if it has none."""
        progress = query.lastProgress
        return get_offset_lag(json.loads(progress.json)) if progress else None


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, per_batch: int | None = None) -> Topic:
    """Return the Kafka or folder topic at `address`.

    Kafka addresses have the form `kafka://host:port[,host:port]/name[?option=value]`; anything
    else is a folder path. The `partitions` option is the topic's partition count and is required
    for writes. All other options are passed to the connector.

    `per_batch` limits the micro-batch size, in messages for Kafka or in files for a folder.
    """
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address, batch_files=per_batch)
    name = url.path.removeprefix("/")
    if not url.netloc or not name:
        raise ValueError("a Kafka address has the form kafka://host:port/topic")
    options = dict(parse_qsl(url.query))
    partitions = int(options.pop("partitions")) if "partitions" in options else None
    return KafkaTopic(
        url.netloc, name, options, per_batch or KafkaTopic.batch_messages, partitions
    )


def to_kafka(messages: DataFrame, partitions: int) -> DataFrame:
    """Format messages for Spark's Kafka sink, with one task per partition to preserve order."""
    partition_key = "coalesce(msg_key, string(sent_micros))"
    header = (
        f"named_struct('key', '{_SENT_HEADER}', 'value', binary(string(sent_micros)))"
    )
    return (
        messages.withColumn(
            "partition", F.expr(f"pmod(hash({partition_key}), {partitions})")
        )
        .repartitionById(partitions, "partition")
        .sortWithinPartitions("sent_micros")
        .withColumn("headers", F.expr(f"array({header})"))
        .selectExpr("msg_key AS key", "msg_value AS value", "partition", "headers")
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename and decode Kafka source columns. The send time header overrides Kafka's timestamp."""
    header_value = (
        f"get(filter(headers, header -> header.key = '{_SENT_HEADER}'), 0).value"
    )
    micros_expr = (
        f"coalesce(try_cast(string({header_value}) AS bigint), unix_micros(timestamp))"
    )
    return records.selectExpr(
        f"{_micros_to_utc_sql(micros_expr)} AS msg_ts",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "make_valid_utf8(CAST(key AS string)) AS msg_key",
        "make_valid_utf8(CAST(value AS string)) AS msg_value",
    )


def get_offset_lag(progress: dict) -> int:
    """Return the total offset lag across all partitions in a Kafka stream's progress report."""
    return sum(
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in progress["sources"]
        for topic, partitions in (source.get("latestOffset") or {}).items()
        for partition, latest_offset in partitions.items()
    )


def _micros_to_utc_sql(micros_expr: str) -> str:
    """Build SQL to convert epoch microseconds to a UTC TIMESTAMP_NTZ in any session time zone."""
    return f"timestampadd(MICROSECOND, {micros_expr}, {_EPOCH})"
