"""What late orders and prices change in position windows that were published before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import market_value
from ledgerline.operators import ordered, windows

WINDOW = ["level", "cusip", "account", "sub_account", "window_end"]
TICK, END = 0, 1


def _prices(ends: DataFrame, ticks: DataFrame, wait_ms: int) -> DataFrame:
    """Final and published price of each cusip and window end, by the ticks' own timestamps.

    A tick counts from its timestamp on, and for the published price not before it had arrived in
    time. Ordered by when they count from, the last tick is the one with the greatest timestamp so
    far, so one ordered scan finds both prices.
    """
    arrived = F.unix_millis("bus_time") - F.lit(wait_ms + 1)
    tick = F.struct("event_time", "bus_partition", "bus_offset", "price")
    none = F.lit(None).cast("struct<event_time:bigint,bus_partition:int,bus_offset:bigint,price:decimal(24,16)>")

    def kinds(final: Column, published: Column) -> Column:
        return F.explode(F.array(F.struct(F.lit("final").alias("kind"), final.alias("at")), F.struct(F.lit("published").alias("kind"), published.alias("at"))))

    last = F.col("window_end") - F.lit(1)
    rows = (ticks.select("cusip", kinds(F.col("event_time"), F.greatest(F.col("event_time"), arrived)).alias("x"), F.lit(TICK).alias("side"),
                         tick.alias("tick"), F.lit(None).cast("bigint").alias("window_end"))
            .unionByName(ends.select("cusip", kinds(last, last).alias("x"), F.lit(END).alias("side"), none.alias("tick"), "window_end")))
    found = ordered.greatest_upto(rows.select("cusip", "x.kind", "x.at", "side", "tick", "window_end"), ["cusip", "kind"], ["at", "side"], "tick", "last")
    return (found.where(F.col("side") == END).groupBy("cusip", "window_end")
            .agg(*[F.max(F.when(F.col("kind") == kind, F.col("last.price"))).alias(f"{kind}_price") for kind in ("final", "published")]))


def restated_windows(legs: DataFrame, ticks: DataFrame, wait_ms: int) -> DataFrame:
    """Windows whose published quantity or price isn't the final one, with both values.

    ``legs`` are timed by the orders' own timestamps. A window is published ``wait_ms`` after its
    end, from the legs and ticks that had arrived by then; its figures are null if no leg had.
    """
    in_time = F.unix_millis("bus_time") <= F.try_add("window_end", F.lit(wait_ms))
    totals = windows.by_level(legs, "bus_time").groupBy(*WINDOW).agg(
        F.sum("quantity").alias("final_quantity"), F.sum(F.when(in_time, F.col("quantity"))).alias("published_quantity"))
    prices = _prices(totals.select("cusip", "window_end").distinct(), ticks, wait_ms)
    both = totals.join(prices, ["cusip", "window_end"], "left").withColumn(
        "published_price", F.when(F.col("published_quantity").isNotNull(), F.col("published_price")))
    same = F.col("published_quantity").eqNullSafe(F.col("final_quantity")) & F.col("published_price").eqNullSafe(F.col("final_price"))
    return both.where(~same).select(
        *WINDOW, "published_quantity", "final_quantity", "published_price", "final_price",
        market_value("published_price", "published_quantity").alias("published_value"),
        market_value("final_price", "final_quantity").alias("final_value"))
