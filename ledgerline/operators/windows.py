"""Windowed netting of signed legs.

Windows are epoch-aligned and half-open, ``[window_end - size, window_end)``, labelled by their
end in epoch ms. A window with no leg gives no row; zero totals stay; null keys form one group.
A windowed position is the net change in that window, not a holding.

Every aggregation here is a ``groupBy`` with a partial (map-side) and a final step, so a hot
security is combined on each input partition before anything is shuffled. The same functions
serve batch tables and streams: with a watermark on ``ts`` Spark emits each window once, in
append mode, when the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import window_end_ms

SYMBOL = ["cusip"]
ACCOUNT = ["cusip", "account", "sub_account"]

ONE_MINUTE = 60_000
THREE_MINUTES = 180_000
FIVE_MINUTES = 300_000
TEN_MINUTES = 600_000
HALF_MINUTE = 30_000
ONE_HOUR = 3_600_000


def _duration(size_ms: int) -> str:
    return f"{size_ms} milliseconds"


def event_window(ts: str | Column, size_ms: int) -> Column:
    """The tumbling window holding ``ts`` (a timestamp column), as Spark's window struct."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, _duration(size_ms))


def window_totals(legs: DataFrame, keys: list[str], size_ms: int) -> DataFrame:
    """Net quantity per key and window: ``keys..., window_end, quantity`` (64-bit)."""
    grouped = legs.groupBy(*keys, event_window("ts", size_ms).alias("w"))
    return grouped.agg(F.sum("quantity").alias("quantity")).select(
        *keys, F.unix_millis(F.col("w.end")).alias("window_end"), "quantity")


def by_level(legs: DataFrame, *kept: str, symbol_size_ms: int = ONE_MINUTE,
             account_size_ms: int = THREE_MINUTES) -> DataFrame:
    """Every leg once for its security and once for its account, each with that level's window end:
    ``level, cusip, account, sub_account, window_end, quantity`` and the columns ``kept``."""
    none = F.lit(None).cast("string")
    per_level = F.explode(F.array(
        F.struct(F.lit("symbol").alias("level"), none.alias("account"),
                 none.alias("sub_account"),
                 window_end_ms("event_time", symbol_size_ms).alias("window_end")),
        F.struct(F.lit("account").alias("level"), F.col("account").alias("account"),
                 F.col("sub_account").alias("sub_account"),
                 window_end_ms("event_time", account_size_ms).alias("window_end"))))
    return legs.select("cusip", "quantity", *kept, per_level.alias("x")).select(
        "x.level", "cusip", "x.account", "x.sub_account", "x.window_end", "quantity", *kept)


def positions(legs: DataFrame, symbol_size_ms: int = ONE_MINUTE,
              account_size_ms: int = THREE_MINUTES) -> DataFrame:
    """Security positions (1-minute windows, null accounts) and account positions (3-minute
    windows) as one frame: ``level, cusip, account, sub_account, window_end, quantity``.

    Both levels come from one aggregation, as with grouping sets, so a table is scanned, parsed and
    shuffled once for both outputs.
    """
    expanded = by_level(legs, symbol_size_ms=symbol_size_ms, account_size_ms=account_size_ms)
    return (expanded.groupBy("level", "cusip", "account", "sub_account", "window_end")
            .agg(F.sum("quantity").alias("quantity")))


def net_flow(legs: DataFrame, size_ms: int) -> DataFrame:
    """One total per window across every security and account: ``window_end, quantity``."""
    return window_totals(legs, [], size_ms)


def positions_carry_first(legs: DataFrame, size_ms: int = ONE_MINUTE) -> DataFrame:
    """Security positions that also carry the account and sub-account of the window's first leg
    in order of (time, bus_partition, bus_offset, leg_no), for consumers that read one account
    off every security total."""
    first_key = F.struct("event_time", "bus_partition", "bus_offset", "leg_no")
    grouped = legs.groupBy("cusip", event_window("ts", size_ms).alias("w"))
    return grouped.agg(
        F.sum("quantity").alias("quantity"),
        F.min_by(F.struct("account", "sub_account"), first_key).alias("first"),
    ).select("cusip", F.unix_millis(F.col("w.end")).alias("window_end"), "quantity",
             F.col("first.account").alias("account"),
             F.col("first.sub_account").alias("sub_account"))


def _nulls_first(cols: list[str]) -> list[Column]:
    """Sort fields that order text ascending with nulls first."""
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNotNull(), F.col(c)]
    return out


def largest_per_window(totals: DataFrame, key_cols: list[str], outer_ms: int) -> DataFrame:
    """For every outer window that holds ``window_end - 1``, the one totals row with the greatest
    signed quantity, not summed again. Ties go to the earliest window_end, then to the smallest
    key by text with nulls first.

    ``min_by`` is a partial aggregate, so each input partition keeps one candidate per outer
    window before the shuffle; a busy hour costs no more than a quiet one.
    """
    outer_end = (F.col("window_end") - F.lit(1)) - F.pmod(F.col("window_end") - F.lit(1),
                                                          F.lit(outer_ms)) + F.lit(outer_ms)
    rank = F.struct(-F.col("quantity"), F.col("window_end"), *_nulls_first(key_cols))
    best = F.min_by(F.struct(*key_cols, "window_end", "quantity"), rank)
    return (totals.groupBy(outer_end.alias("outer_end")).agg(best.alias("b"))
            .select("outer_end", *[F.col(f"b.{c}").alias(c) for c in key_cols],
                    F.col("b.window_end").alias("window_end"),
                    F.col("b.quantity").alias("quantity")))


def order_batches(orders: DataFrame, size_ms: int = ONE_HOUR) -> DataFrame:
    """The order ids of each security per window, in order of (time, bus_partition,
    bus_offset), resends included: ``cusip, window_end, order_count, order_ids``.

    The id list is the result itself, so each (security, window) group is collected whole;
    the sort runs on the collected structs, after the partial collection per input partition.
    """
    item = F.struct("t", "bus_partition", "bus_offset", "order_id")
    grouped = orders.groupBy("cusip", event_window(F.timestamp_millis("t"), size_ms).alias("w"))
    return grouped.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sort_array(F.collect_list(item)).alias("items"),
    ).select("cusip", F.unix_millis(F.col("w.end")).alias("window_end"), "order_count",
             F.transform("items", lambda i: i["order_id"]).alias("order_ids"))
