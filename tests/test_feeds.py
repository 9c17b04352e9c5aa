"""Validation and typing of hand-made feed records, including broken ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.sources import feeds

T0 = dt.datetime(2026, 3, 2, 14, 0, 0)

# Made-up order messages for the test: each names the fault it carries, or "ok".
GOOD = ('{"timestamp":1772460000000,"eos":false,"orderId":"O1","cusip":"C1","assetType":"Bond",'
        '"buySell":"BUY","bidOffer":101.1234567890123456,"currency":"USD","quantity":150,'
        '"orderTime":0,"allocations":[{"account":"ACC1","subAccount":"S1","quantity":100},'
        '{"account":" acc2","subAccount":"S1 ","orderId":"O1","orderSize":"SMALL",'
        '"quantity":"50"}]}')
ORDERS = {
    "ok": GOOD,
    "ok_no_side": GOOD.replace('"buySell":"BUY"', '"buySell":null'),
    "ok_empty_allocations": '{"cusip":"C2","allocations":[]}',
    "ok_quoted_quantity": GOOD.replace('"quantity":150', '"quantity":"150"'),
    "truncated": GOOD[:80],
    "empty": "",
    "null": None,
    "unknown_field": GOOD.replace('"eos":false', '"eos":false,"venue":"X"'),
    "hold": GOOD.replace('"BUY"', '"HOLD"'),
    "lower_case_side": GOOD.replace('"BUY"', '"buy"'),
    "null_cusip": GOOD.replace('"cusip":"C1"', '"cusip":null'),
    "null_allocations": GOOD.replace(GOOD[GOOD.index('"allocations"'):-1], '"allocations":null'),
    "nested": ('{"cusip":"C3","buySell":"SELL","allocations":[{"subAccount":{"account":"ACC9",'
               '"subAccount":"S9","benchmark":null,"composedKey":"ACC9_S9"},"quantity":7}]}'),
    "overflow": GOOD.replace('"quantity":100', '"quantity":3000000000'),
    "fraction": GOOD.replace('"quantity":100', '"quantity":1.5'),
    "number_as_cusip": GOOD.replace('"cusip":"C1"', '"cusip":12'),
    "too_many_places": GOOD.replace("101.1234567890123456", "101.12345678901234567"),
}


@pytest.fixture(scope="module")
def order_feed(spark):
    rows = [("in", 0, i, T0 + dt.timedelta(seconds=i), None, v)
            for i, v in enumerate(ORDERS.values())]
    rows.append(rows[0])  # a stored copy of the first record
    return spark.createDataFrame(rows, feeds.FEED_SCHEMA), list(ORDERS)


def test_verdicts(order_feed):
    feed, names = order_feed
    got = {names[r.bus_offset]: (r.accepted, r.reason)
           for r in feeds.verdicts(feeds.order_records(feed)).collect()}
    assert len(got) == len(names)
    for name, (accepted, reason) in got.items():
        assert accepted == name.startswith("ok"), (name, reason)
        assert (reason is None) == accepted and (reason is None or reason.strip())


def test_typed_order_keeps_text_and_exact_decimal(order_feed):
    feed, names = order_feed
    rows = {names[r.bus_offset]: r for r in feeds.accepted_orders(feed).collect()}
    ok = rows["ok"]
    assert ok.bid_offer == Decimal("101.1234567890123456")
    assert [(a.account, a.sub_account, a.quantity) for a in ok.allocations] == [
        ("ACC1", "S1", 100), (" acc2", "S1 ", 50)]
    assert ok.allocations[1].order_id == "O1" and ok.allocations[0].order_id is None
    assert rows["ok_empty_allocations"].allocations == []
    assert rows["ok_empty_allocations"].quantity == 0
    assert rows["ok_quoted_quantity"].quantity == 150


def test_nested_allocations_are_normalised(order_feed):
    feed, names = order_feed
    rows = {names[r.bus_offset]: r for r in feeds.accepted_orders(feed, allow_nested=True).collect()}
    nested = rows["nested"].allocations
    assert [(a.account, a.sub_account, a.order_id, a.order_size, a.quantity) for a in nested] == [
        ("ACC9", "S9", None, None, 7)]
    assert "hold" not in rows and "unknown_field" not in rows


def test_price_verdicts(spark):
    # Made-up price ticks for the test.
    ticks = ['{"timestamp":0,"eos":false,"id":"P1","cusip":"C1","price":2.1234567890123456,'
             '"effectiveDateTime":0}',
             '{"id":"P2","cusip":"C1","price":"-3.5"}',
             '{"id":"P3","cusip":"C1","price":null}',
             '{"id":"P4","cusip":null,"price":1}',
             '{"id":"P5","cusip":"C1","price":123456789.5}']
    rows = [("price", 0, i, T0, None, v) for i, v in enumerate(ticks)]
    feed = spark.createDataFrame(rows, feeds.FEED_SCHEMA)
    got = {r.bus_offset: r for r in feeds.price_records(feed).collect()}
    assert [got[i].accepted for i in range(5)] == [True, True, False, False, False]
    assert got[0].price == Decimal("2.1234567890123456")
    assert got[1].price == Decimal("-3.5") and got[1].event_time == 0


def test_orders_whose_allocations_differ_in_kind(spark):
    """Plain allocations are read together; these made-up lists look plain, but one entry isn't."""
    entry = '{"account":"A","subAccount":"S","quantity":%s}'
    lists = {"-2147483648": [-2147483648], "2147483647": [2147483647, 1], "2147483648": None, '"7"': [7, 1], "null": [0, 1], "1.5": None}
    cases = [(f"[{entry % n}{',' + entry % 1 if expected and len(expected) > 1 else ''}]", expected) for n, expected in lists.items()]
    cases += [(f"[null,{entry % 1}]", None), (f'["A",{entry % 1}]', None), (f'[{{"account":"A"}},{entry % 1}]', [0, 1]), ("[]", [])]
    rows = [("orders", 0, i, T0, None, f'{{"cusip":"C","allocations":{text}}}') for i, (text, _) in enumerate(cases)]
    found = {r.bus_offset: [a.quantity for a in r.allocations] for r in feeds.accepted_orders(spark.createDataFrame(rows, feeds.FEED_SCHEMA)).collect()}
    assert found == {i: expected for i, (_, expected) in enumerate(cases) if expected is not None}
