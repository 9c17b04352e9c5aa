"""Write jobs: the results that other systems read, as feeds of JSON messages and as tables.

Everything that follows from orders is written from one parse of the order feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import holdings, legs as leg_ops, windows
from ledgerline.operators.windows import ACCOUNT
from ledgerline.plans import batch, ingest
from ledgerline.sinks import publish

LARGEST_KEYS = ["outer_end", *ACCOUNT]


def _largest(legs: DataFrame, inner_ms: int, outer_ms: int) -> DataFrame:
    totals = windows.window_totals(legs, ACCOUNT, inner_ms)
    return publish.totals_messages(windows.largest_per_window(totals, ACCOUNT, outer_ms), LARGEST_KEYS)


#: Each feed's messages, made of signed legs.
LEG_FEEDS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "positions": lambda legs: publish.position_messages(windows.positions(legs)),
    "legs": publish.leg_messages,
    "complete_legs": lambda legs: publish.leg_messages(leg_ops.drop_incomplete_legs(legs)),
    "leg_pairs": publish.pair_messages,
    "totals_5min": lambda legs: publish.totals_messages(windows.window_totals(legs, ACCOUNT, windows.FIVE_MINUTES), ACCOUNT),
    "largest_hourly": lambda legs: _largest(legs, windows.FIVE_MINUTES, windows.ONE_HOUR),
    "largest_half_minute": lambda legs: _largest(legs, windows.HALF_MINUTE, windows.HALF_MINUTE),
}


def write_order_feeds(spark: SparkSession, folder: str, out: str, names: list[str] | None = None) -> None:
    """Write the feeds of ``LEG_FEEDS``, or those named, to folders of their names under ``out``."""
    legs = ingest.once(batch.legs(spark, folder), folder)
    for name in names or LEG_FEEDS:
        publish.write_feed(LEG_FEEDS[name](legs), f"{out}/{name}")


def republish(spark: SparkSession, folder: str, out: str) -> None:
    """Write accepted orders and ticks back in wire form, to the feeds ``orders`` and ``prices``."""
    publish.write_feed(batch.republish_orders(spark, folder), f"{out}/orders")
    publish.write_feed(batch.republish_prices(spark, folder), f"{out}/prices")


def write_holdings(spark: SparkSession, folder: str, path: str) -> None:
    """Write end-of-day holdings as a table partitioned by ``as_of_date``."""
    held = holdings.end_of_day_holdings(ingest.once(batch.legs(spark, folder), folder), ACCOUNT)
    held.write.partitionBy("as_of_date").parquet(path)
