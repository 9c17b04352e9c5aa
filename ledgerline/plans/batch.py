"""Whole jobs over a folder of landed tables, one function per result.

Every function takes a session and the folder holding ``order_feed``, ``price_feed``,
``position_feed`` and ``bill_yields`` (parquet) and returns the result as a lazy DataFrame;
nothing is collected. The functions read whole tables; filters and column choices reach the
parquet scans through Catalyst.

A folder given as ``ingest.TypedTables(path)`` holds typed tables instead; the jobs then read accepted orders, ticks and positions from there and skip the JSON parse and the
deduplication of the raw feeds. Jobs about the raw records themselves (validation, landing
completeness, rejected counts) need the landed feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import arrival_ms, market_value, text_key, utc_date
from ledgerline.operators import holdings, legs as leg_ops, quality, rates, restatements, valuation, windows
from ledgerline.operators.limits import limit_crossings, with_limit
from ledgerline.plans import ingest
from ledgerline.session import stored
from ledgerline.sinks import publish
from ledgerline.sources import feeds

POSITION_COLUMNS = ["level", "cusip", "account", "sub_account", "window_end", "quantity"]
# One account's legs in a security are few, so its scans use wide time buckets.
ACCOUNT_BUCKET_MS = 600_000


# ---------------------------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------------------------

def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_table(spark, folder, "order_feed")


def price_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_table(spark, folder, "price_feed")


def position_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_table(spark, folder, "position_feed")


def orders(spark: SparkSession, folder: str, allow_nested: bool = False) -> DataFrame:
    if not allow_nested and isinstance(folder, ingest.TypedTables):
        return ingest.read_typed(spark, folder, ingest.ORDER_TABLE).select(
            "topic", *feeds.ORDER_COLUMNS)
    return feeds.accepted_orders(order_feed(spark, folder), allow_nested)


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    if isinstance(folder, ingest.TypedTables):
        return ingest.read_typed(spark, folder, ingest.TICK_TABLE).select(
            "topic", *feeds.PRICE_COLUMNS)
    return feeds.accepted_prices(price_feed(spark, folder))


def published_positions(spark: SparkSession, folder: str, level: str | None = None
                        ) -> DataFrame:
    if isinstance(folder, ingest.TypedTables):
        out = ingest.read_typed(spark, folder, ingest.POSITION_TABLE).select(
            "topic", *feeds.POSITION_COLUMNS)
    else:
        out = feeds.accepted_positions(position_feed(spark, folder))
    return out if level is None else out.where(F.col("level") == F.lit(level))


def legs(spark: SparkSession, folder: str, time: str = "arrival") -> DataFrame:
    return leg_ops.signed_legs(orders(spark, folder), time)


# ---------------------------------------------------------------------------------------------
# Feeds: validation, typing, republishing
# ---------------------------------------------------------------------------------------------

def validate_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.verdicts(feeds.order_records(order_feed(spark, folder)))


def validate_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.verdicts(feeds.price_records(price_feed(spark, folder)))


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders(spark, folder).select(*feeds.ORDER_COLUMNS)


def ingest_nested_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders(spark, folder, allow_nested=True).select(
        "bus_partition", "bus_offset", "order_id", "cusip", "buy_sell", "quantity", "event_time",
        "allocations")


def ingest_prices(spark: SparkSession, folder: str) -> DataFrame:
    return ticks(spark, folder).select(*feeds.PRICE_COLUMNS)


def ingest_positions(spark: SparkSession, folder: str) -> DataFrame:
    return published_positions(spark, folder).select(*feeds.POSITION_COLUMNS)


def republish_orders(spark: SparkSession, folder: str) -> DataFrame:
    return publish.order_messages(orders(spark, folder))


def republish_prices(spark: SparkSession, folder: str) -> DataFrame:
    return publish.price_messages(ticks(spark, folder))


# ---------------------------------------------------------------------------------------------
# Legs and windowed positions
# ---------------------------------------------------------------------------------------------

def orders_to_signed_allocations(spark: SparkSession, folder: str) -> DataFrame:
    return legs(spark, folder).select(*leg_ops.LEG_COLUMNS)


def account_legs(spark: SparkSession, folder: str, account: str = "ACC16",
                 sub_account: str = "S18") -> DataFrame:
    return leg_ops.account_legs(legs(spark, folder), account, sub_account).select(
        *leg_ops.LEG_COLUMNS)


def drop_incomplete_legs(spark: SparkSession, folder: str) -> DataFrame:
    return leg_ops.drop_incomplete_legs(legs(spark, folder)).select(*leg_ops.LEG_COLUMNS)


def orders_to_positions(spark: SparkSession, folder: str) -> DataFrame:
    return windows.positions(legs(spark, folder)).select(*POSITION_COLUMNS)


def positions_by_payload_time(spark: SparkSession, folder: str) -> DataFrame:
    return windows.positions(legs(spark, folder, time="payload")).select(*POSITION_COLUMNS)


def positions_by_symbol_carry_first(spark: SparkSession, folder: str) -> DataFrame:
    return windows.positions_carry_first(legs(spark, folder), windows.ONE_MINUTE)


def security_flow_10min(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_totals(legs(spark, folder), windows.SYMBOL, windows.TEN_MINUTES)


def net_flow_1min(spark: SparkSession, folder: str) -> DataFrame:
    return windows.net_flow(legs(spark, folder), windows.ONE_MINUTE)


def net_flow_5min(spark: SparkSession, folder: str) -> DataFrame:
    return windows.net_flow(legs(spark, folder), windows.FIVE_MINUTES)


def keyed_window_totals_5min(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_totals(legs(spark, folder), windows.ACCOUNT, windows.FIVE_MINUTES)


def hourly_largest_position(spark: SparkSession, folder: str) -> DataFrame:
    totals = windows.window_totals(legs(spark, folder), windows.ACCOUNT, windows.FIVE_MINUTES)
    return windows.largest_per_window(totals, windows.ACCOUNT, windows.ONE_HOUR)


def half_minute_largest_position(spark: SparkSession, folder: str) -> DataFrame:
    totals = windows.window_totals(legs(spark, folder), windows.ACCOUNT, windows.HALF_MINUTE)
    return windows.largest_per_window(totals, windows.ACCOUNT, windows.HALF_MINUTE)


def subaccount_key():
    """The compact text position key: cusip, sub-account and sub-account again, pipe-joined,
    a null printed as ``null``; the account is left out."""
    return text_key("cusip", "sub_account", "sub_account")


def largest_position_subaccount_key(spark: SparkSession, folder: str) -> DataFrame:
    keyed = legs(spark, folder).withColumn("position_key", subaccount_key())
    totals = windows.window_totals(keyed, ["position_key"], windows.FIVE_MINUTES)
    return windows.largest_per_window(totals, ["position_key"], windows.ONE_HOUR)


def hourly_order_batches(spark: SparkSession, folder: str) -> DataFrame:
    return windows.order_batches(leg_ops.order_time(orders(spark, folder)), windows.ONE_HOUR)


# ---------------------------------------------------------------------------------------------
# Holdings
# ---------------------------------------------------------------------------------------------

def running_position_by_security(spark: SparkSession, folder: str) -> DataFrame:
    out = holdings.running_position(ingest.once(legs(spark, folder), folder), ["cusip"])
    return out.select("bus_partition", "bus_offset", "leg_no", "cusip", "event_time",
                      "quantity", "position")


def running_position_by_account(spark: SparkSession, folder: str) -> DataFrame:
    out = holdings.running_position(ingest.once(legs(spark, folder), folder), windows.ACCOUNT, ACCOUNT_BUCKET_MS)
    return out.select("bus_partition", "bus_offset", "leg_no", "cusip", "account",
                      "sub_account", "event_time", "quantity", "position")


def orders_to_settled_positions(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.settled_positions(ingest.once(legs(spark, folder), folder), ["cusip"], 5_000)


def settled_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.settled_positions(ingest.once(legs(spark, folder), folder), windows.ACCOUNT, 50_000,
                                      ACCOUNT_BUCKET_MS)


def end_of_day_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.end_of_day_holdings(ingest.once(legs(spark, folder), folder), windows.ACCOUNT)


def timed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return ticks(spark, folder).withColumn("tick_time", arrival_ms("bus_time"))


def end_of_day_valuation(spark: SparkSession, folder: str) -> DataFrame:
    day = utc_date(F.timestamp_millis("tick_time"))
    trades = ingest.once(legs(spark, folder), folder)
    prices = holdings.last_price_at(timed_ticks(spark, folder), day, "as_of_date",
                                    holdings.leg_days(trades))
    valued = holdings.end_of_day_holdings(trades, windows.ACCOUNT).join(prices, ["cusip", "as_of_date"], "left")
    return valued.select("as_of_date", *windows.ACCOUNT, "quantity", "price",
                         market_value(F.col("price"), F.col("quantity")).alias("market_value"))


def daily_profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """What each security, account and sub-account gained or lost per day, on holdings and on the
    day's trades."""
    trades, prices = ingest.once(legs(spark, folder), folder), ingest.once(timed_ticks(spark, folder), folder)
    return holdings.daily_profit(valuation.price_trades(trades, prices), prices, windows.ACCOUNT,
                                 holdings.leg_days(trades))


def hourly_account_value(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross value of each account's portfolio at the end of every trading hour."""
    return holdings.hourly_account_value(ingest.once(legs(spark, folder), folder), timed_ticks(spark, folder))


def intraday_exposure_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Where an account's running position in a security crosses the account's limit, per 3-minute
    window. Legs, and legs with their limits, are stored once each, as the scans read them twice."""
    limits = feeds.read_table(spark, folder, "position_limits")
    limited = stored(with_limit(ingest.once(legs(spark, folder), folder), limits), "limited-legs")
    return limit_crossings(limited, windows.THREE_MINUTES)


def _holdings(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    return legs(spark, folder).groupBy(*keys).agg(F.sum("quantity").alias("quantity"))


def security_exposure_latest(spark: SparkSession, folder: str) -> DataFrame:
    prices = valuation.latest_prices(ticks(spark, folder))
    return valuation.value_holdings(_holdings(spark, folder, ["cusip"]), prices, ["cusip"])


def account_exposure_latest(spark: SparkSession, folder: str) -> DataFrame:
    prices = valuation.latest_prices(ticks(spark, folder))
    return valuation.value_holdings(_holdings(spark, folder, windows.ACCOUNT), prices,
                                    windows.ACCOUNT)


# ---------------------------------------------------------------------------------------------
# Valuation
# ---------------------------------------------------------------------------------------------

def positions_to_market_values(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.value_positions(ingest.once(published_positions(spark, folder), folder), ingest.once(ticks(spark, folder), folder))


def value_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.value_positions(ingest.once(published_positions(spark, folder), folder), ingest.once(ticks(spark, folder), folder),
                                     time="event")


def unvalued_positions(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.unvalued_positions(ingest.once(published_positions(spark, folder), folder),
                                        ingest.once(ticks(spark, folder), folder))


def revalue_on_tick(spark: SparkSession, folder: str) -> DataFrame:
    out = valuation.revalue_on_tick(ingest.once(published_positions(spark, folder, "symbol"), folder),
                                    ingest.once(ticks(spark, folder), folder))
    return out.select("bus_partition", "bus_offset", "cusip", "quantity", "price",
                      "market_value", "position_time")


def revalue_accounts_on_tick(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.revalue_accounts_on_tick(ingest.once(published_positions(spark, folder, "account"), folder),
                                              ingest.once(ticks(spark, folder), folder))


def value_first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    out = valuation.value_first_arrival(ingest.once(published_positions(spark, folder, "symbol"), folder),
                                        ingest.once(ticks(spark, folder), folder))
    return out.select("trigger", "bus_partition", "bus_offset", "cusip", "quantity", "price",
                      "market_value")


def value_accounts_first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.value_first_arrival(ingest.once(published_positions(spark, folder, "account"), folder),
                                         ingest.once(ticks(spark, folder), folder))


def orders_to_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Window positions computed from orders, each valued at the last tick whose tick time
    (arrival minus 5 s) is at or before the window's last millisecond."""
    return valuation.value_windows(ingest.once(orders_to_positions(spark, folder), folder), ingest.once(ticks(spark, folder), folder))


def stale_prices(spark: SparkSession, folder: str, max_age_ms: int = 900_000) -> DataFrame:
    """Securities that :func:`orders_to_valuations` values at a price older than ``max_age_ms``."""
    return valuation.stale_prices(orders_to_valuations(spark, folder), max_age_ms)


def valuation_restatements(spark: SparkSession, folder: str, wait_ms: int = 60_000) -> DataFrame:
    """Position windows whose quantity or price changed after they were first published,
    ``wait_ms`` after their end, because orders or prices arrived late."""
    return restatements.restated_windows(
        ingest.once(legs(spark, folder, time="payload"), folder), ticks(spark, folder), wait_ms)


def price_bars_1min(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.price_bars(timed_ticks(spark, folder), windows.ONE_MINUTE)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.latest_prices(ticks(spark, folder))


def latest_account_positions(spark: SparkSession, folder: str) -> DataFrame:
    pos = published_positions(spark, folder, "account")
    return valuation.latest_by(pos, windows.ACCOUNT, ["bus_time", "bus_partition", "bus_offset"],
                               ["quantity", F.col("event_time").alias("position_time")])


# ---------------------------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------------------------

def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_orders(orders(spark, folder))


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_orders(orders(spark, folder))


def order_quantity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_quantity_breaks(orders(spark, folder))


def rejected_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejected_record_counts(
        feeds.order_records(order_feed(spark, folder)),
        feeds.price_records(price_feed(spark, folder)),
        feeds.position_records(position_feed(spark, folder)))


def landing_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.landing_completeness(order_feed(spark, folder), price_feed(spark, folder),
                                        position_feed(spark, folder))


def reconcile_published_positions(spark: SparkSession, folder: str) -> DataFrame:
    computed = orders_to_positions(spark, folder).where(F.col("level") == F.lit("account"))
    return quality.reconcile_positions(computed, published_positions(spark, folder, "account"))


# ---------------------------------------------------------------------------------------------
# Bill rates
# ---------------------------------------------------------------------------------------------

def ingest_bill_yields(spark: SparkSession, folder: str) -> DataFrame:
    return rates.current_quotes(feeds.read_table(spark, folder, "bill_yields"))


def bill_price_stream(spark: SparkSession, folder: str) -> DataFrame:
    return rates.bill_prices(ingest_bill_yields(spark, folder))


def _returns(spark: SparkSession, folder: str) -> DataFrame:
    return rates.daily_returns(bill_price_stream(spark, folder))


def bill_return_report(spark: SparkSession, folder: str) -> DataFrame:
    return rates.return_report(_returns(spark, folder))


def monthly_return_stats_last20(spark: SparkSession, folder: str) -> DataFrame:
    return rates.monthly_stats(_returns(spark, folder), last_n=20)


# ---------------------------------------------------------------------------------------------
# Published feeds
# ---------------------------------------------------------------------------------------------

def publish_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Window positions as wide JSON messages for the positionsBySymbol and positionsByAct
    feeds."""
    return publish.position_messages(orders_to_positions(spark, folder))


def publish_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Valued published positions as JSON messages for the mvBySymbol and mvByAct feeds."""
    return publish.valuation_messages(positions_to_market_values(spark, folder))


def publish_signed_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Signed legs as JSON messages."""
    return publish.leg_messages(legs(spark, folder))
