"""Edge cases of validation, exact values, UTC dates and late orders, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import market_value, utc_date, utc_hour
from ledgerline.operators import quality, windows
from ledgerline.operators.legs import signed_legs
from ledgerline.sources import feeds

MESSAGES = {
    feeds.order_records: '{"timestamp": 1, "cusip": "A", "buySell": "BUY", "quantity": 1, "allocations": []}',
    feeds.price_records: '{"timestamp": 1, "cusip": "A", "id": "t1", "price": 100.5}',
    feeds.position_records: '{"timestamp": 1, "cusip": "A", "quantity": 1}',
}


@pytest.mark.parametrize("validate", MESSAGES, ids=lambda f: f.__name__)
def test_value_is_one_complete_object(spark, validate):
    message = MESSAGES[validate]
    good = [message, message + "\n", message + "\t", message + "\r\n", "  " + message]
    bad = [message * 2, message + " }", message + " junk }", message + ", 1", message[:-1], "[" + message + "]"]
    rows = [("positionsBySymbol", 0, i, dt.datetime(2026, 3, 2), None, v) for i, v in enumerate(good + bad)]
    verdicts = validate(spark.createDataFrame(rows, feeds.FEED_SCHEMA)).orderBy("bus_offset").collect()
    assert [v.accepted for v in verdicts] == [True] * len(good) + [False] * len(bad)


def test_market_value_is_exact_for_large_quantities(spark):
    cases = [("101.1234567890123456", 12345678901234), ("101.1234567890123456", -12345678901234),
             ("-0.9999999999999999", 2**63 - 1), ("99.5", 3), ("100", 0)]
    df = spark.createDataFrame([(Decimal(p), q) for p, q in cases], "p decimal(24,16), q long")
    got = [r[0] for r in df.select(market_value("p", "q")).collect()]
    import decimal
    with decimal.localcontext(decimal.Context(prec=60)):
        assert got == [Decimal(p) * q for p, q in cases]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "Asia/Kolkata"])
def test_dates_and_hours_are_utc_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = F.timestamp_millis(F.lit(1_772_494_200_000))  # 2026-03-02 23:30 UTC
        row = spark.range(1).select(utc_date(ts).cast("string"), F.unix_seconds(utc_hour(ts))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2026-03-02", 1_772_492_400)


def test_any_timestamp_counts(spark):
    """Made-up orders stamped with the ends of the 64-bit range, in nanoseconds and in milliseconds."""
    order = "bus_partition int, bus_offset long, bus_time timestamp, order_id string, cusip string, buy_sell string, event_time long, allocations array<struct<account:string,sub_account:string,quantity:int>>"
    times = [-2**63, 2**63 - 1, 1_772_494_200_000_000_000, 1_772_494_200_000]
    orders = spark.createDataFrame([(0, i, dt.datetime(2026, 3, 2), "o", "A", "BUY", t, [("ACC1", "S1", 5)]) for i, t in enumerate(times)], order)
    found = windows.positions(signed_legs(orders, time="payload")).where("level = 'symbol'").collect()
    ends = [t - t % 60_000 + 60_000 for t in times]
    assert {r.window_end for r in found} == {None if e > 2**63 - 1 else e for e in ends} and sum(r.quantity for r in found) == 20
    late = {r.event_time: r.lateness_ms for r in quality.late_orders(orders).collect()}
    assert late == {-2**63: 2**63 - 1}
    published = orders.select("bus_time", "bus_partition", "bus_offset", "cusip", F.lit("ACC1").alias("account"), F.lit("S1").alias("sub_account"), "event_time", F.lit(5).cast("long").alias("quantity"))
    computed = spark.createDataFrame([("A", "ACC1", "S1", 1_772_494_200_001, 5)], "cusip string, account string, sub_account string, window_end long, quantity long")
    assert {r.window_end for r in quality.reconcile_positions(computed, published).collect()} == {-2**63 + 1, None, times[2] + 1}
