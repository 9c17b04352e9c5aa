"""Valuing positions at prices: as-of joins between the position feed and the price feed.

Positions and ticks are put into one frame (a tagged union) and ordered per security by time,
side (ticks before positions at equal times), bus partition and offset. A lookup of "the last
tick before this position" (or the reverse) is then one ordered scan per security, split into
time buckets by :mod:`ledgerline.operators.ordered`, instead of a range join whose size grows
with the square of a security's activity.

``market_value = price x quantity`` is exact to 16 places (see
:func:`ledgerline.functions.columns.market_value`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import ARRIVAL_OFFSET_MS, arrival_ms, market_value, window_end_ms
from ledgerline.operators import ordered

TICK, POSITION = 0, 1
# Arrival order uses bus time in microseconds.
ARRIVAL_BUCKET_US = ordered.DEFAULT_BUCKET_MS * 1000
# Accounts' holdings are carried into each bucket with ticks, so these buckets are a day wide.
HOLDING_BUCKET_US = 86_400_000_000
SHARE_SIZE = 2_000
ORDER = ["_t", "_side", "bus_partition", "bus_offset"]


def _tick_rows(ticks: DataFrame, time: str) -> DataFrame:
    if time == "arrival":
        t = F.unix_micros("bus_time")
        tick_time = arrival_ms("bus_time", ARRIVAL_OFFSET_MS)
    else:
        t = F.col("event_time")
        tick_time = F.col("event_time")
    return ticks.select(
        "cusip", "bus_partition", "bus_offset", t.alias("_t"), F.lit(TICK).alias("_side"),
        F.struct("price", tick_time.alias("price_time"), F.col("bus_partition").alias("tp"),
                 F.col("bus_offset").alias("to")).alias("_tick"),
        F.lit(None).cast("struct<level:string,account:string,sub_account:string,"
                         "quantity:bigint,position_time:bigint>").alias("_pos"))


def _position_rows(positions: DataFrame, time: str) -> DataFrame:
    t = F.unix_micros("bus_time") if time == "arrival" else F.col("event_time")
    return positions.select(
        "cusip", "bus_partition", "bus_offset", t.alias("_t"), F.lit(POSITION).alias("_side"),
        F.lit(None).cast("struct<price:decimal(24,16),price_time:bigint,tp:int,to:bigint>")
        .alias("_tick"),
        F.struct("level", "account", "sub_account", "quantity",
                 F.col("event_time").alias("position_time")).alias("_pos"))


def _events(positions: DataFrame, ticks: DataFrame, time: str) -> DataFrame:
    return _tick_rows(ticks, time).unionByName(_position_rows(positions, time))


def _bucket(time: str) -> int:
    return ARRIVAL_BUCKET_US if time == "arrival" else ordered.DEFAULT_BUCKET_MS


def with_last_tick(positions: DataFrame, ticks: DataFrame, time: str = "arrival") -> DataFrame:
    """Every position with the last earlier tick of its cusip (``tick`` struct, null when there
    is none). ``time='arrival'`` orders by bus time; ``time='event'`` by the JSON timestamps."""
    scanned = ordered.last_before(_events(positions, ticks, time), ["cusip"], ORDER, "_tick",
                                  "tick", _bucket(time))
    return scanned.where(F.col("_side") == F.lit(POSITION))


VALUATION_COLUMNS = ["bus_partition", "bus_offset", "level", "cusip", "account", "sub_account",
                     "quantity", "price", "market_value", "position_time", "price_time"]


def _arrival_of(t: str, keep_time: bool) -> list[Column]:
    """``time``, an arrival in epoch ms, from one in microseconds, if it's asked for."""
    return [F.floor(F.col(t) / F.lit(1000)).alias("time")] if keep_time else []


def value_positions(positions: DataFrame, ticks: DataFrame, time: str = "arrival", keep_time: bool = False) -> DataFrame:
    """Positions of both levels valued at the last earlier tick of their cusip; positions with
    no earlier tick give no row. ``keep_time`` adds the position's arrival as ``time``."""
    found = with_last_tick(positions, ticks, time).where(F.col("tick").isNotNull())
    return found.select(
        "bus_partition", "bus_offset", "_pos.level", "cusip", "_pos.account",
        "_pos.sub_account", "_pos.quantity", F.col("tick.price").alias("price"),
        market_value(F.col("tick.price"), F.col("_pos.quantity")).alias("market_value"),
        "_pos.position_time", F.col("tick.price_time").alias("price_time"), *_arrival_of("_t", keep_time))


def unvalued_positions(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Positions with no earlier tick of their cusip: exactly those missing from
    :func:`value_positions`."""
    missing = with_last_tick(positions, ticks).where(F.col("tick").isNull())
    return missing.select("bus_partition", "bus_offset", "_pos.level", "cusip", "_pos.account",
                          "_pos.sub_account", "_pos.quantity", "_pos.position_time")


def revalue_on_tick(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each tick values the last earlier position of its cusip (pass one level only); ticks
    before any position give no row. Columns identify the tick."""
    scanned = ordered.last_before(_events(positions, ticks, "arrival"), ["cusip"], ORDER, "_pos",
                                  "pos", ARRIVAL_BUCKET_US)
    found = scanned.where((F.col("_side") == F.lit(TICK)) & F.col("pos").isNotNull())
    return found.select(
        "bus_partition", "bus_offset", "cusip", "pos.account", "pos.sub_account",
        "pos.quantity", F.col("_tick.price").alias("price"),
        market_value(F.col("_tick.price"), F.col("pos.quantity")).alias("market_value"),
        "pos.position_time")


def value_first_arrival(positions: DataFrame, ticks: DataFrame, keep_time: bool = False) -> DataFrame:
    """The two-slot rule, per cusip: if its first record in arrival order is a tick,
    positions emit, valued at the last earlier tick (trigger 'position'); if it is a position,
    ticks emit, valuing the last earlier position (trigger 'tick').

    One ordered scan carries the last tick, the last position and the first side along.
    ``keep_time`` adds the arrival of the emitting record as ``time``.
    """
    scanned = ordered.last_of_each(_events(positions, ticks, "arrival"), ["cusip"], ORDER,
                                   {"tick": "_tick", "pos": "_pos"}, "_side", "first_side", ARRIVAL_BUCKET_US)
    # The side that arrived first fills its slot; the other side's arrivals emit.
    found = scanned.where((F.col("_side") != F.col("first_side")) & F.col("tick").isNotNull() & F.col("pos").isNotNull())
    return found.select(
        F.when(F.col("_side") == F.lit(TICK), F.lit("tick")).otherwise(F.lit("position")).alias("trigger"),
        "bus_partition", "bus_offset", "cusip", "pos.account", "pos.sub_account", "pos.quantity",
        F.col("tick.price").alias("price"),
        market_value(F.col("tick.price"), F.col("pos.quantity")).alias("market_value"), *_arrival_of("_t", keep_time))


def revalue_accounts_on_tick(positions: DataFrame, ticks: DataFrame, bucket_us: int = HOLDING_BUCKET_US,
                             keep_time: bool = False, share_size: int = SHARE_SIZE) -> DataFrame:
    """Each tick values the latest earlier position of every (account, sub_account) of its
    cusip: one row per tick and holding key. ``keep_time`` adds the tick's arrival as ``time``.
    If both inputs tell which of their rows are ``fresh``, ``changed`` is added: whether a row would
    be missing or different without those.

    A position holds from its arrival up to the key's next one. The result has a row per tick and
    active key, so a busy security is split in two ways: by time buckets, into which positions are
    carried if the bucket has ticks, and by shares of its accounts, each with about ``share_size``
    positions, to which its ticks are copied. What is shuffled then stays close to the positions
    and ticks themselves, however many rows they make together.
    """
    key = ["cusip", "account", "sub_account"]
    arrival = F.unix_micros("bus_time")
    in_order = Window.partitionBy(F.struct(*key)).orderBy("bus_time", "bus_partition", "bus_offset")
    marks = "fresh" in positions.columns and "fresh" in ticks.columns
    # What the key held without the fresh positions; null if nothing.
    old = F.last(F.when(~F.col("fresh"), F.struct("quantity")), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) if marks else None
    same = [F.coalesce(old["quantity"] == F.col("quantity"), F.lit(False)).alias("same")] if marks else []
    spans = positions.select(*key, "quantity", arrival.alias("since"), F.lead(arrival).over(in_order).alias("until"), *same)
    tk = ticks.select("cusip", "bus_partition", "bus_offset", "price", arrival.alias("t"),
                      F.floor(arrival / F.lit(bucket_us)).alias("b"), *(["fresh"] if marks else []))
    buckets = tk.groupBy("cusip").agg(F.collect_set("b").alias("buckets"))
    shares = positions.groupBy("cusip").agg(F.ceil(F.count(F.lit(1)) / F.lit(share_size)).alias("shares"))
    touched = F.filter("buckets", lambda b: (b >= F.floor(F.col("since") / F.lit(bucket_us)))
                       & (F.col("until").isNull() | (b <= F.floor(F.col("until") / F.lit(bucket_us)))))
    held = spans.join(buckets, "cusip").join(shares, "cusip").select(
        *spans.columns, F.explode(touched).alias("b"),
        F.pmod(F.xxhash64("account", "sub_account"), F.col("shares")).alias("share"))
    copied = tk.join(shares, "cusip").select(
        *tk.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"))
    # At equal times ticks come before positions.
    found = copied.join(held, ["cusip", "b", "share"]).where(
        (F.col("since") < F.col("t")) & (F.col("until").isNull() | (F.col("t") <= F.col("until"))))
    return found.select(
        "bus_partition", "bus_offset", "cusip", "account", "sub_account", "quantity", "price",
        market_value(F.col("price"), F.col("quantity")).alias("market_value"), *_arrival_of("t", keep_time),
        *([(F.col("fresh") | ~F.col("same")).alias("changed")] if marks else []))


def last_tick_at(events: DataFrame, ticks: DataFrame) -> DataFrame:
    """``events`` (``cusip``, a time ``_t`` in epoch ms and the rest in a struct ``_pos``) with
    ``tick``: price and time of the cusip's last tick at or before ``_t``, ticks ordered by (tick
    time, bus_partition, bus_offset). A tick's time is its arrival minus 5 s."""
    tick_time = arrival_ms("bus_time", ARRIVAL_OFFSET_MS)
    tick_rows = ticks.select(
        "cusip", tick_time.alias("_t"), F.lit(TICK).alias("_side"), "bus_partition",
        "bus_offset", F.struct("price", tick_time.alias("price_time")).alias("_tick"),
        F.lit(None).cast(events.schema["_pos"].dataType).alias("_pos"))
    event_rows = events.select(
        "cusip", "_t", F.lit(POSITION).alias("_side"),
        F.lit(0).alias("bus_partition"), F.lit(0).cast("bigint").alias("bus_offset"),
        F.lit(None).cast("struct<price:decimal(24,16),price_time:bigint>").alias("_tick"), "_pos")
    scanned = ordered.last_before(tick_rows.unionByName(event_rows), ["cusip"], ORDER,
                                  "_tick", "tick")
    return scanned.where(F.col("_side") == F.lit(POSITION)).select("cusip", "_t", "_pos", "tick")


def value_windows(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Window positions (``level, cusip, account, sub_account, window_end, quantity``) valued at
    the cusip's last tick at or before the window's last millisecond. Positions with no such tick
    give no row."""
    ends = positions.select(
        "cusip", (F.col("window_end") - F.lit(1)).alias("_t"),
        F.struct("level", "account", "sub_account", "window_end", "quantity").alias("_pos"))
    found = last_tick_at(ends, ticks).where(F.col("tick").isNotNull())
    return found.select(
        "_pos.level", "cusip", "_pos.account", "_pos.sub_account", "_pos.window_end",
        "_pos.quantity", F.col("tick.price").alias("price"),
        market_value(F.col("tick.price"), F.col("_pos.quantity")).alias("market_value"),
        F.col("tick.price_time").alias("price_time"))


def price_trades(legs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Legs with the ``price`` of their cusip's last tick at or before the leg's time, null if
    there is none: ``cusip, account, sub_account, event_time, quantity, price``."""
    trades = legs.select("cusip", F.col("event_time").alias("_t"),
                         F.struct("account", "sub_account", "quantity").alias("_pos"))
    return last_tick_at(trades, ticks).select(
        "cusip", "_pos.account", "_pos.sub_account", F.col("_t").alias("event_time"),
        "_pos.quantity", F.col("tick.price").alias("price"))


def stale_prices(valued: DataFrame, max_age_ms: int) -> DataFrame:
    """Of valued windows (see :func:`value_windows`), the securities and window ends whose price
    is older than ``max_age_ms``: ``cusip, window_end, price, price_time, age_ms``."""
    age = F.col("window_end") - F.col("price_time")
    return (valued.select("cusip", "window_end", "price", "price_time", age.alias("age_ms"))
            .where(F.col("age_ms") > F.lit(max_age_ms)).distinct())


def price_bars(ticks: DataFrame, size_ms: int) -> DataFrame:
    """Opening, highest, lowest and closing price and the number of ticks per cusip and window.
    ``ticks`` carry ``tick_time`` in epoch ms."""
    order = F.struct("tick_time", "bus_partition", "bus_offset")
    return ticks.groupBy("cusip", window_end_ms("tick_time", size_ms).alias("window_end")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"))


def latest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str | Column]
              ) -> DataFrame:
    """One row per key: ``values`` of its last row in ``order``. A partial aggregate, so a hot
    key is reduced on every input partition before the shuffle."""
    value = F.struct(*[F.col(v) if isinstance(v, str) else v for v in values])
    best = F.max_by(value, F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_last")).select(*keys, "_last.*")


def latest_prices(ticks: DataFrame) -> DataFrame:
    """The last tick of every cusip in arrival order (bus_time, bus_partition, bus_offset):
    ``cusip, price_id, price, price_time``; price_time is arrival minus 5 s, epoch ms."""
    return latest_by(ticks, ["cusip"], ["bus_time", "bus_partition", "bus_offset"],
                     ["price_id", "price",
                      arrival_ms("bus_time", ARRIVAL_OFFSET_MS).alias("price_time")])


def value_holdings(holdings: DataFrame, prices: DataFrame, keys: list[str]) -> DataFrame:
    """Holdings with ``price`` and ``market_value`` from a one-row-per-cusip price table; null
    where the cusip has no price. The price table has one row per security, so the planner
    broadcasts it when its measured size allows and shuffles otherwise."""
    joined = holdings.join(prices.select("cusip", "price"), "cusip", "left")
    return joined.select(*keys, "quantity", "price",
                         market_value(F.col("price"), F.col("quantity")).alias("market_value"))
