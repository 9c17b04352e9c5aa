"""Message-bus topics to landed tables, and messages back to the bus.

The bus is read and written with Spark's Kafka connector, whose columns are mapped here. Landed
tables are partitioned by topic and UTC date of arrival and hold each bus record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import utc_date
from ledgerline.sources.feeds import RECORD_ID

LANDED = ("topic string, bus_partition int, bus_offset long, bus_time timestamp, msg_key string, value string, "
          "land_date date, batch long")


def read_topics(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Bus topics as a stream, from their first record on. Needs the Kafka connector."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load())


def write_topics(messages: DataFrame, servers: str, checkpoint: str) -> StreamingQuery:
    """Send a stream of messages (``topic``, ``value``) to the bus. Needs the Kafka connector."""
    return (bus_messages(messages).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint).start())


def bus_messages(messages: DataFrame) -> DataFrame:
    """Messages in the connector's columns; like the upstream jobs', they have no key."""
    return messages.select("topic", F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))


def landed_records(bus: DataFrame) -> DataFrame:
    """The connector's columns as those of a landed feed, with the date that it's landed under.
    Keys and messages are taken as they are; nothing is parsed or left out."""
    return bus.select("topic", F.col("partition").cast("int").alias("bus_partition"), F.col("offset").cast("long").alias("bus_offset"),
                      F.col("timestamp").alias("bus_time"), F.decode("key", "UTF-8").alias("msg_key"), F.decode("value", "UTF-8").alias("value"),
                      utc_date("timestamp").alias("land_date"))


def land_batch(records: DataFrame, path: str, batch: int) -> None:
    """Add records to the landed tables unless they are there. A batch that is done again
    replaces what it had written."""
    spark = records.sparkSession
    known = spark.read.schema(LANDED).parquet(path).where(F.col("batch") < batch).select(*RECORD_ID, "land_date") if batch else None
    fresh = records.dropDuplicates(RECORD_ID)
    if known is not None:  # only the dates of this batch are read
        fresh = fresh.join(known, [*RECORD_ID, "land_date"], "left_anti")
    (fresh.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "land_date", "batch").parquet(path))


def start_landing(bus: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Land a stream of bus records; after a stop it goes on from the last landed offsets."""
    writer = (landed_records(bus).writeStream.foreachBatch(lambda df, batch: land_batch(df, path, batch))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(path).drop("batch")
