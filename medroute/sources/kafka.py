"""Kafka connector settings and frames.

The jobs run on Parquet dumps and on Kafka alike: a Kafka source yields the
same columns as a dump once ``timestampType`` is renamed.  These helpers
build the option maps; they need the spark-sql-kafka package on the
classpath at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Client settings of the original deployment: commit cadence, producer
# batching and consumer fetch sizes.
PRODUCER_DEFAULTS = {
    "kafka.linger.ms": "10",
    "kafka.batch.size": "32768",
    "kafka.compression.type": "lz4",
    "kafka.acks": "1",
    "kafka.buffer.memory": "67108864",
}
CONSUMER_DEFAULTS = {
    "kafka.fetch.min.bytes": "1024",
    "kafka.fetch.max.wait.ms": "500",
    "kafka.max.poll.records": "500",
    "kafka.session.timeout.ms": "30000",
}


def security_options(jaas_config: str | None) -> dict[str, str]:
    """SASL/SCRAM login over plain text, as the brokers expect."""
    if not jaas_config:
        return {}
    return {
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.mechanism": "SCRAM-SHA-256",
        "kafka.sasl.jaas.config": jaas_config,
    }


def read_options(bootstrap_servers: str, topics, jaas_config: str | None = None,
                 max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``readStream.format('kafka')``: the listed topics, from the
    earliest offset when the checkpoint has none, with record headers."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "failOnDataLoss": "true",
        **CONSUMER_DEFAULTS,
        **security_options(jaas_config),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def write_options(bootstrap_servers: str, jaas_config: str | None = None,
                  fixed_topic: str | None = None) -> dict[str, str]:
    """Options for ``writeStream.format('kafka')``.  Without ``fixed_topic``
    each row's ``topic`` column names its destination."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, **PRODUCER_DEFAULTS,
            **security_options(jaas_config)}
    if fixed_topic:
        opts["topic"] = fixed_topic
    return opts


def read_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A Kafka stream with the columns of a dump."""
    return (
        spark.readStream.format("kafka").options(**options).load()
        .withColumnRenamed("timestampType", "timestamp_type")
    )


def broker_frame(df: DataFrame) -> DataFrame:
    """The columns a Kafka sink takes: topic, key, value and headers."""
    cols = [F.col("topic"), F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value")]
    if "headers" in df.columns:
        cols.append(F.col("headers"))
    return df.select(*cols)
