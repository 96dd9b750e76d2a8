"""Message topics backed by Kafka or by a Parquet folder with the same record schema."""

import json
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tickloom import schemas
from tickloom.sources.dated_table import DatedTable, needs_rebalance

BatchWriter = Callable[[DataFrame, int], None]

# Maps Kafka column names to record column names.
KAFKA_COLUMNS = {
    "partition": "partition_no",
    "offset": "offset_no",
    "timestamp": "sent_at",
    "key": "msg_key",
    "value": "msg_value",
}

# Producer settings: wait for all in-sync replicas, retry failed sends, and linger briefly to batch records.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
}


class Topic(Protocol):
    """Records to publish have `sent_at`, `msg_key` and `msg_value`; consumed records also have a partition and offset."""

    def check(self) -> None:
        """Raise if the topic's configuration is invalid."""

    def read(self) -> DataFrame:
        """Read the topic as a batch, from the earliest offset."""

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, from the earliest offset."""

    def publish(self, records: DataFrame, sequence: str) -> None:
        """Publish records numbered by a unique `sequence` column."""

    def publisher(self, order_by: Sequence[str]) -> BatchWriter:
        """Return a micro-batch writer for one run that sorts each key's records by `order_by`."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with exactly-once writes. `headers` is the DDL schema of any extra columns to store."""

    spark: SparkSession
    path: str
    headers: str = ""
    partitions: int = 256

    @property
    def _table(self) -> DatedTable:
        schema = ", ".join(filter(None, [schemas.RECORDS, self.headers]))
        return DatedTable(
            self.spark, self.path, schema, schemas.RECORD_ID, "sent_at", "sent_date"
        )

    def check(self) -> None:
        self._table.create()

    def read(self) -> DataFrame:
        return self._table.read()

    def read_stream(self) -> DataFrame:
        return self._table.read_stream()

    def publish(self, records: DataFrame, sequence: str) -> None:
        table = replace(self._table, rebalance=needs_rebalance(records, "sent_at"))
        table.merge(self._placed(records, col(sequence)))

    def publisher(self, order_by: Sequence[str]) -> BatchWriter:
        append = self._table.appender()
        row_number = F.row_number().over(
            Window.partitionBy("partition_no").orderBy(*order_by)
        )
        # A retried micro-batch gets the same offsets, which allows its records to be deduplicated.
        return lambda records, batch_id: append(
            self._placed(records, lit(batch_id << 32).cast("long") + row_number)
        )

    def _placed(self, records: DataFrame, offset: Column) -> DataFrame:
        """Assign a partition (by key hash) and an offset, unless the records already have both from another topic."""
        if set(schemas.RECORD_ID) <= set(records.columns):
            return records
        partition = pmod(F.hash("msg_key"), lit(self.partitions))
        return records.withColumn("partition_no", partition).withColumn(
            "offset_no", offset
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    name: str
    servers: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    max_batch_records: int = 50_000_000

    @classmethod
    def from_environment(
        cls, spark: SparkSession, name: str, environment: Mapping[str, str] = os.environ
    ) -> Self:
        """Read the brokers and optional credentials from environment variables to keep them off the command line."""
        servers = environment.get("KAFKA_BOOTSTRAP_SERVERS", "")
        return cls(
            spark,
            name,
            servers,
            environment.get("KAFKA_API_KEY"),
            environment.get("KAFKA_API_SECRET"),
        )

    def check(self) -> None:
        if not self.name or not self.servers:
            raise ValueError("a Kafka topic needs a name and bootstrap servers")
        if bool(self.username) != bool(self.password):
            raise ValueError("Kafka credentials need both a key and a secret")

    def connection_options(self) -> dict[str, str]:
        """Return the broker connection options, enabling SASL over TLS if credentials are set."""
        self.check()
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username:
            username, password = (
                json.dumps(value, ensure_ascii=False)
                for value in (self.username, self.password)
            )
            login_module = "org.apache.kafka.common.security.plain.PlainLoginModule"
            options |= {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": f"{login_module} required username={username} password={password};",
            }
        return options

    def consumer_options(self) -> dict[str, str]:
        """Return the options for reading the topic from the earliest offset."""
        return self.connection_options() | {
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    def producer_options(self) -> dict[str, str]:
        """Return the options for writing to the topic."""
        return self.connection_options() | PRODUCER_OPTIONS | {"topic": self.name}

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.consumer_options()).load()
        )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options()
        )
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.max_batch_records).load()
        )

    def publish(self, records: DataFrame, sequence: str) -> None:
        self._send(records.sortWithinPartitions(sequence))

    def publisher(self, order_by: Sequence[str]) -> BatchWriter:
        return lambda records, _: self._send(
            records.repartition("msg_key").sortWithinPartitions(*order_by)
        )

    def _send(self, records: DataFrame) -> None:
        to_kafka(records).write.format("kafka").options(
            **self.producer_options()
        ).save()


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return df.select(
        *(
            col(kafka_name).alias(record_name)
            for kafka_name, record_name in KAFKA_COLUMNS.items()
        )
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to key/value rows for Spark's Kafka sink. Kafka assigns the timestamp, partition and offset."""
    return records.select(
        *(
            col(KAFKA_COLUMNS[name]).cast("binary").alias(name)
            for name in ("key", "value")
        )
    )
