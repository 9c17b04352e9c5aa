"""JSON messages for the downstream feeds, and writers for feed folders.

Each function turns a typed frame into ``topic``-tagged wire messages with ``to_json``; null
fields are written as null, not omitted, so every consumer sees the full record shape. Exact
decimals keep all 16 places (zero may be spelled ``0E-16``; compare parsed values, not text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WRITE_NULLS = {"ignoreNullFields": "false"}

SYMBOL_POSITIONS_TOPIC = "positionsBySymbol"
ACCOUNT_POSITIONS_TOPIC = "positionsByAct"
SYMBOL_VALUES_TOPIC = "mvBySymbol"
ACCOUNT_VALUES_TOPIC = "mvByAct"


def to_json(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), WRITE_NULLS)


def _none(name: str, dtype: str = "string") -> Column:
    return F.lit(None).cast(dtype).alias(name)


def position_messages(positions: DataFrame) -> DataFrame:
    """Positions (``level, cusip, account, sub_account, window_end, quantity``) as the wide
    netting record: timestamp = window_end - 1, order fields null, orderTime 0."""
    topic = F.when(F.col("level") == F.lit("symbol"), F.lit(SYMBOL_POSITIONS_TOPIC)).otherwise(
        F.lit(ACCOUNT_POSITIONS_TOPIC))
    value = to_json(
        (F.col("window_end") - F.lit(1)).alias("timestamp"), F.lit(False).alias("eos"),
        _none("orderId"), F.col("cusip"), _none("assetType"), _none("buySell"),
        _none("bidOffer", "decimal(24,16)"), _none("currency"), F.col("quantity"),
        F.lit(0).cast("bigint").alias("orderTime"), F.col("account"),
        F.col("sub_account").alias("subAccount"))
    return positions.select(topic.alias("topic"), "cusip", "account", "sub_account",
                            "window_end", value.alias("value"))


def with_valuation_message(valuations: DataFrame) -> DataFrame:
    """Adds ``topic`` (mvBySymbol or mvByAct, by level) and the message ``value``: ``cusip,
    account, subAccount, quantity, mktVal, orderId`` (always 0)."""
    topic = F.when(F.col("level") == F.lit("symbol"), F.lit(SYMBOL_VALUES_TOPIC)).otherwise(
        F.lit(ACCOUNT_VALUES_TOPIC))
    value = to_json(F.col("cusip"), F.col("account"), F.col("sub_account").alias("subAccount"),
                    F.col("quantity"), F.col("market_value").alias("mktVal"),
                    F.lit(0).alias("orderId"))
    return valuations.withColumns({"topic": topic, "value": value})


def valuation_messages(valuations: DataFrame) -> DataFrame:
    """The messages of valued positions, named by the position record they value."""
    return with_valuation_message(valuations).select(
        "topic", "bus_partition", "bus_offset", "value")


def order_messages(orders: DataFrame) -> DataFrame:
    """Typed orders back in wire form; reading them back gives the same order."""
    allocations = F.transform("allocations", lambda a: F.struct(
        a["account"].alias("account"), a["sub_account"].alias("subAccount"),
        a["order_id"].alias("orderId"), a["order_size"].alias("orderSize"),
        a["quantity"].alias("quantity")))
    value = to_json(
        F.col("event_time").alias("timestamp"), F.lit(False).alias("eos"),
        F.col("order_id").alias("orderId"), F.col("cusip"),
        F.col("asset_type").alias("assetType"), F.col("buy_sell").alias("buySell"),
        F.col("bid_offer").alias("bidOffer"), F.col("currency"), F.col("quantity"),
        F.col("order_time").alias("orderTime"), allocations.alias("allocations"))
    return orders.select("bus_partition", "bus_offset", value.alias("value"))


def price_messages(prices: DataFrame) -> DataFrame:
    """Typed ticks back in wire form."""
    value = to_json(F.col("event_time").alias("timestamp"), F.lit(False).alias("eos"),
                    F.col("price_id").alias("id"), F.col("cusip"), F.col("price"),
                    F.col("effective_time").alias("effectiveDateTime"))
    return prices.select("bus_partition", "bus_offset", value.alias("value"))


def leg_messages(legs: DataFrame) -> DataFrame:
    """Signed legs as compact JSON: cusip, account, subAccount, quantity, timestamp."""
    value = to_json(F.col("order_id").alias("orderId"), F.col("cusip"), F.col("account"),
                    F.col("sub_account").alias("subAccount"), F.col("quantity"),
                    F.col("event_time").alias("timestamp"))
    return legs.select("bus_partition", "bus_offset", "leg_no", value.alias("value"))


def pair_messages(legs: DataFrame) -> DataFrame:
    """(cusip, quantity) pairs of signed legs."""
    return legs.select("bus_partition", "bus_offset", "leg_no",
                       to_json(F.col("cusip"), F.col("quantity")).alias("value"))


def totals_messages(totals: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keyed window totals as JSON: key fields, windowEnd and quantity."""
    value = to_json(*[F.col(c) for c in key_cols], F.col("window_end").alias("windowEnd"),
                    F.col("quantity"))
    return totals.select(*key_cols, "window_end", value.alias("value"))


def write_feed(messages: DataFrame, path: str, mode: str = "errorifexists",
               partition_by: str | None = "topic") -> None:
    """Write messages as parquet files under ``path``, one folder per topic when present.

    The default mode refuses to write into an existing folder; pass ``append`` to add to one.
    """
    writer = messages.write.mode(mode)
    if partition_by and partition_by in messages.columns:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
