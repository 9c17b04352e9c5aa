"""Signed legs: one row per allocation of an order.

A leg carries the order's cusip, the allocation's account and sub-account exactly as written
(case, white space and nulls kept) and the allocation quantity as a 64-bit integer, negated
unless the order side is exactly ``BUY`` (a null side sells). The order's own quantity is
ignored; an empty allocation list gives no leg; a resent order gives its legs again.

A leg's time is, by default, its arrival: the bus append time minus the producer offset of 5 s
(epoch ms). ``time="payload"`` takes the order's own JSON timestamp instead, which makes a
backfill replayable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import ARRIVAL_OFFSET_MS, arrival_ms, signed_quantity

LAST_TIMESTAMP_MS = 9_200_000_000_000_000

LEG_COLUMNS = ["bus_partition", "bus_offset", "leg_no", "order_id", "cusip", "account",
               "sub_account", "quantity", "event_time"]


def order_time(orders: DataFrame, time: str = "arrival",
               offset_ms: int = ARRIVAL_OFFSET_MS) -> DataFrame:
    """Adds ``t``: the order's time in epoch ms, by arrival or by payload, as it is written."""
    if time == "arrival":
        return orders.withColumn("t", arrival_ms("bus_time", offset_ms))
    if time == "payload":
        return orders.withColumn("t", F.col("event_time"))
    raise ValueError(f"time must be 'arrival' or 'payload', not {time!r}")


def signed_legs(orders: DataFrame, time: str = "arrival",
                offset_ms: int = ARRIVAL_OFFSET_MS) -> DataFrame:
    """One row per allocation: ``bus_partition, bus_offset, leg_no`` (position in the
    allocation array from 0), ``order_id, cusip, account, sub_account``, the signed 64-bit
    ``quantity`` and ``event_time`` (epoch ms). Also keeps ``ts``, the same time as a timestamp,
    null if none can hold it (beyond the year 294,000), and the order's arrival ``bus_time``."""
    timed = order_time(orders, time, offset_ms)
    exploded = timed.select(
        "bus_partition", "bus_offset", "bus_time", "order_id", "cusip", "buy_sell", "t",
        F.posexplode("allocations").alias("leg_no", "a"))
    return exploded.select(
        "bus_partition", "bus_offset", F.col("leg_no").cast("int").alias("leg_no"),
        "order_id", "cusip",
        F.col("a.account").alias("account"),
        F.col("a.sub_account").alias("sub_account"),
        signed_quantity(F.col("a.quantity"), F.col("buy_sell")).alias("quantity"),
        F.col("t").alias("event_time"),
        F.when(F.col("t").between(-LAST_TIMESTAMP_MS, LAST_TIMESTAMP_MS), F.timestamp_millis(F.col("t"))).alias("ts"),
        "bus_time",
    )


def account_legs(legs: DataFrame, account: str = "ACC16", sub_account: str = "S18") -> DataFrame:
    """Legs booked to exactly this account and sub-account (case and white space matter; a null
    never matches). Both equalities reach the scan as pushed filters when legs come from a
    stored leg table."""
    return legs.where((F.col("account") == F.lit(account))
                      & (F.col("sub_account") == F.lit(sub_account)))


def drop_incomplete_legs(legs: DataFrame) -> DataFrame:
    """Legs with a cusip, an account and a sub-account (blank text counts as present)."""
    return legs.dropna(subset=["cusip", "account", "sub_account"])
