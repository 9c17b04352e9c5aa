"""Ingest job: parse each landed feed once into stored typed tables and a quarantine table.

Analytics that read the typed tables skip the JSON parse and the deduplicating shuffle of the
raw feed entirely and read only the columns they use. Tables are partitioned by arrival date, so
a job over a date range reads only those partitions. Jobs in :mod:`ledgerline.plans.batch` read
these tables when their folder is given as ``TypedTables(path)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_date
from ledgerline.operators import rates
from ledgerline.session import stored
from ledgerline.sources import feeds

ORDER_TABLE = "orders"
TICK_TABLE = "ticks"
POSITION_TABLE = "positions"
QUARANTINE_TABLE = "quarantine"
QUOTES_TABLE = "bill_yields.parquet"


class TypedTables(str):
    """The path of a folder written by :func:`write_typed_tables`, to tell it from one of landed
    feeds."""


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_date", utc_date("bus_time"))


def write_typed_tables(spark: SparkSession, folder: str, out_dir: str,
                       mode: str = "errorifexists") -> None:
    """Parses the order, price and position feeds under ``folder`` once each and writes the
    typed tables and the quarantine (rejected records with their reasons) under ``out_dir``.
    Each feed has its own part of the quarantine, so that a rerun replaces what it wrote before.
    The accepted and the rejected records are written in one pass each; nothing is cached."""
    readers = [
        (feeds.order_records, "order_feed", ORDER_TABLE, feeds.ORDER_COLUMNS),
        (feeds.price_records, "price_feed", TICK_TABLE, feeds.PRICE_COLUMNS),
        (feeds.position_records, "position_feed", POSITION_TABLE, feeds.POSITION_COLUMNS),
    ]
    for validate, feed_name, table, columns in readers:
        records = validate(feeds.read_table(spark, folder, feed_name))
        (_with_date(records.where("accepted").select("topic", *columns))
         .write.mode(mode).partitionBy("arrival_date").parquet(os.path.join(out_dir, table)))
        (_with_date(feeds.rejected(records)).write.mode(mode).partitionBy("arrival_date")
         .parquet(os.path.join(out_dir, QUARANTINE_TABLE, f"feed={feed_name}")))
    quotes = rates.current_quotes(feeds.read_table(spark, folder, "bill_yields"))
    quotes.write.mode(mode).parquet(os.path.join(out_dir, QUOTES_TABLE))


def read_typed(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A typed table written by :func:`write_typed_tables`."""
    return spark.read.parquet(os.path.join(out_dir, table))


def once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` for a job that reads it more than once: parsed once and stored, unless the folder holds
    typed tables already."""
    return df if isinstance(folder, TypedTables) else stored(df, "typed")
