"""Published and republished messages read back to the same values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import batch
from ledgerline.sources import feeds


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def _as_feed(messages, topic):
    return messages.select(F.lit(topic).alias("topic"), "bus_partition", "bus_offset",
                           F.current_timestamp().alias("bus_time"),
                           F.lit(None).cast("string").alias("msg_key"), "value")


def test_republished_orders_read_back_the_same(spark, folder):
    original = batch.ingest_orders(spark, folder).drop("bus_time")
    again = feeds.accepted_orders(_as_feed(batch.republish_orders(spark, folder), "in"))
    assert _rows(original, original.columns) == _rows(again, original.columns)


def test_republished_prices_read_back_the_same(spark, folder):
    original = batch.ingest_prices(spark, folder).drop("bus_time")
    again = feeds.accepted_prices(_as_feed(batch.republish_prices(spark, folder), "price"))
    assert _rows(original, original.columns) == _rows(again, original.columns)


def test_published_positions_read_back_the_same(spark, folder):
    messages = batch.publish_positions(spark, folder)
    feed = messages.select(
        "topic", F.lit(0).alias("bus_partition"),
        F.monotonically_increasing_id().alias("bus_offset"),
        F.current_timestamp().alias("bus_time"), "value")
    back = feeds.accepted_positions(feed).select(
        "level", "cusip", "account", "sub_account",
        (F.col("event_time") + 1).alias("window_end"), "quantity")
    expected = batch.orders_to_positions(spark, folder)
    got = sorted(map(tuple, back.collect()), key=str)
    assert got == sorted(map(tuple, expected.select(*back.columns).collect()), key=str)


def test_published_valuations_keep_exact_values(spark, folder):
    messages = batch.publish_valuations(spark, folder)
    level = F.when(F.col("topic") == "mvBySymbol", "symbol").otherwise("account")
    parsed = messages.select("bus_partition", "bus_offset", level.alias("level"), F.try_variant_get(
        F.try_parse_json("value"), "$.mktVal", "decimal(38,16)").alias("mkt_val"),
        F.try_variant_get(F.try_parse_json("value"), "$.orderId", "string").alias("order_id"))
    values = batch.positions_to_market_values(spark, folder)
    joined = parsed.join(values, ["level", "bus_partition", "bus_offset"])
    assert joined.count() == values.count()
    assert joined.where(F.col("mkt_val") != F.col("market_value")).count() == 0
    assert {r.order_id for r in parsed.select("order_id").distinct().collect()} == {"0"}


def test_typed_tables_hold_the_accepted_records(spark, folder):
    from ledgerline.plans import ingest
    from ledgerline.session import scratch_dir

    out = scratch_dir(spark, "typed-tables")
    for _ in range(2):  # a rerun replaces all, the quarantine too
        ingest.write_typed_tables(spark, folder, out, mode="overwrite")
    orders = ingest.read_typed(spark, out, ingest.ORDER_TABLE)
    cols = ["bus_partition", "bus_offset", "order_id", "quantity", "event_time"]
    assert _rows(orders, cols) == _rows(batch.ingest_orders(spark, folder), cols)
    quarantine = ingest.read_typed(spark, out, ingest.QUARANTINE_TABLE)
    rejected = batch.validate_order_feed(spark, folder).where("not accepted").count()
    assert quarantine.where("topic = 'in'").count() == rejected


@pytest.fixture(scope="module")
def typed_folder(spark, folder):
    from ledgerline.plans import ingest
    from ledgerline.session import scratch_dir

    out = scratch_dir(spark, "typed-input")
    ingest.write_typed_tables(spark, folder, out, mode="overwrite")
    return ingest.TypedTables(out)


@pytest.mark.parametrize("name", ["orders_to_positions", "positions_to_market_values",
                                  "running_position_by_account", "end_of_day_valuation",
                                  "bill_return_report", "revalue_accounts_on_tick"])
def test_jobs_read_typed_tables_to_the_same_result(spark, folder, typed_folder, name):
    raw = getattr(batch, name)(spark, folder)
    typed = getattr(batch, name)(spark, typed_folder)
    assert _rows(typed, raw.columns) == _rows(raw, raw.columns)
