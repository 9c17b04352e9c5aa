"""A small order book worked by hand: legs, windows, running and settled positions, and the
hourly largest window total. Times are seconds after 2024-01-01 00:00 UTC; each order arrives
5 s after its leg time, the producer offset."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline.operators import legs as leg_ops, valuation, windows
from ledgerline.sources import feeds

BASE_MS = 1_704_067_200_000


def _order(order_id, t, cusip, side, allocations):
    return {"t": t, "msg": json.dumps({
        "timestamp": BASE_MS + int(t * 1000), "eos": False, "orderId": order_id, "cusip": cusip,
        "buySell": side, "quantity": sum(q for _, _, q in allocations),
        "allocations": [{"account": a, "subAccount": s, "quantity": q}
                        for a, s, q in allocations]})}


# Made-up orders for the test.
BOOK = [
    _order("o1", 1, "C1", "BUY", [("ACC1", "S1", 100), ("ACC2", "S1", 50)]),
    _order("o2", 6, "C1", "SELL", [("ACC1", "S1", 30)]),
    _order("o3", 59.999, "C2", "SELL", [("ACC1", "S2", 400)]),
    _order("o4", 60, "C1", None, [("ACC2", "S1", 50)]),
    _order("o5", 70, "C2", "BUY", []),
    _order("o6", 310, "C1", "BUY", [("ACC1", "S1", 60)]),
]


def ms(seconds):
    return BASE_MS + int(round(seconds * 1000))


@pytest.fixture(scope="module")
def legs(spark):
    epoch = dt.datetime(2024, 1, 1)
    rows = [("in", 0, i, epoch + dt.timedelta(seconds=o["t"] + 5), None, o["msg"])
            for i, o in enumerate(BOOK)]
    feed = spark.createDataFrame(rows, feeds.FEED_SCHEMA)
    return leg_ops.signed_legs(feeds.accepted_orders(feed)).cache()


def test_signed_legs(legs):
    got = [r.quantity for r in legs.orderBy("bus_offset", "leg_no").collect()]
    assert got == [100, 50, -30, -400, -50, 60]


def test_positions_by_level(legs):
    got = {tuple(r) for r in windows.positions(legs).collect()}
    assert got == {
        ("symbol", "C1", None, None, ms(60), 120), ("symbol", "C2", None, None, ms(60), -400),
        ("symbol", "C1", None, None, ms(120), -50), ("symbol", "C1", None, None, ms(360), 60),
        ("account", "C1", "ACC1", "S1", ms(180), 70), ("account", "C1", "ACC2", "S1", ms(180), 0),
        ("account", "C2", "ACC1", "S2", ms(180), -400),
        ("account", "C1", "ACC1", "S1", ms(360), 60)}


def test_net_flow(legs):
    got = {tuple(r) for r in windows.net_flow(legs, windows.FIVE_MINUTES).collect()}
    assert got == {(ms(300), -330), (ms(600), 60)}


def test_hourly_largest_position(legs):
    totals = windows.window_totals(legs, windows.ACCOUNT, windows.FIVE_MINUTES)
    got = [tuple(r) for r in windows.largest_per_window(totals, windows.ACCOUNT,
                                                        windows.ONE_HOUR).collect()]
    assert got == [(BASE_MS + 3_600_000, "C1", "ACC1", "S1", ms(300), 70)]


def test_windows_are_valued_at_the_last_tick_before_their_end(spark):
    positions = [("symbol", "C1", None, None, ms(60), 10), ("account", "C1", "ACC1", "S1", ms(180), -4),
                 ("symbol", "C2", None, None, ms(60), 7), ("symbol", "C3", None, None, ms(60), 7)]
    # Made-up ticks: C1 ticks in the last millisecond of its minute and again at its end; C2 only
    # at the end of its minute; C3 never.
    ticks = [("C1", 59.0, "98"), ("C1", 59.999, "99.5"), ("C1", 60.0, "100.25"), ("C2", 60.0, "90")]
    feed = spark.createDataFrame(
        [("price", 0, i, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=t + 5), None,
          json.dumps({"timestamp": 0, "id": f"t{i}", "cusip": c, "price": p}))
         for i, (c, t, p) in enumerate(ticks)], feeds.FEED_SCHEMA)
    windows_ = spark.createDataFrame(
        positions, "level string, cusip string, account string, sub_account string, window_end long, quantity long")
    valued = valuation.value_windows(windows_, feeds.price_records(feed).where("accepted"))
    got = {(r.level, r.cusip, r.window_end, str(r.market_value.normalize()), r.price_time) for r in valued.collect()}
    assert got == {("symbol", "C1", ms(60), "995", ms(59.999)), ("account", "C1", ms(180), "-401", ms(60))}
