"""What the write jobs write reads back as the batch results."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.windows import ACCOUNT
from ledgerline.plans import batch, outputs
from ledgerline.session import scratch_dir
from ledgerline.sources import feeds


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def fields(spark, path: str, *names: str) -> list[tuple]:
    messages = [json.loads(r.value) for r in spark.read.parquet(path).collect()]
    assert all(set(m) == set(names) for m in messages)
    return sorted((tuple(m[n] for n in names) for m in messages), key=str)


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_order_feeds(spark, small):
    out = scratch_dir(spark, "feeds")
    outputs.write_order_feeds(spark, small, out)
    assert sorted(outputs.LEG_FEEDS) == sorted(f for f in os.listdir(out.removeprefix("file:")))
    legs = batch.orders_to_signed_allocations(spark, small)
    assert fields(spark, f"{out}/leg_pairs", "cusip", "quantity") == rows(legs, "cusip", "quantity")
    totals = [*ACCOUNT, "window_end", "quantity"]
    assert fields(spark, f"{out}/totals_5min", "cusip", "account", "sub_account", "windowEnd", "quantity") == rows(batch.keyed_window_totals_5min(spark, small), *totals)
    for name, job in (("largest_hourly", batch.hourly_largest_position), ("largest_half_minute", batch.half_minute_largest_position)):
        assert fields(spark, f"{out}/{name}", "outer_end", "cusip", "account", "sub_account", "windowEnd", "quantity") == rows(job(spark, small), "outer_end", *totals)
    assert spark.read.parquet(f"{out}/complete_legs").count() == batch.drop_incomplete_legs(spark, small).count()
    assert {r.topic for r in spark.read.parquet(f"{out}/positions").select("topic").distinct().collect()} == {"positionsBySymbol", "positionsByAct"}


def test_republished_feeds_and_holdings(spark, small):
    out = scratch_dir(spark, "republished")
    outputs.republish(spark, small, out)
    again = spark.read.parquet(f"{out}/prices").select(F.lit("price").alias("topic"), "bus_partition", "bus_offset", F.current_timestamp().alias("bus_time"), "value")
    columns = ["bus_partition", "bus_offset", "price_id", "cusip", "price", "event_time", "effective_time"]
    assert rows(feeds.accepted_prices(again), *columns) == rows(batch.ingest_prices(spark, small), *columns)
    assert spark.read.parquet(f"{out}/orders").count() == batch.ingest_orders(spark, small).count()
    outputs.write_holdings(spark, small, f"{out}/holdings")
    held = spark.read.parquet(f"{out}/holdings")
    assert rows(held, "as_of_date", *ACCOUNT, "quantity") == rows(batch.end_of_day_holdings(spark, small), "as_of_date", *ACCOUNT, "quantity")
