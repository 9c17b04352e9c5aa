"""Ticks that revalue accounts, on made-up positions and ticks."""

from __future__ import annotations

import pytest

from ledgerline.operators import valuation

POSITIONS = [  # second, partition, offset, account, quantity
    (10, 0, 0, "A", 1), (10, 0, 1, "B", 2), (20, 0, 2, "A", 3), (20, 1, 0, "A", 4), (500, 0, 3, None, 5)]
TICKS = [(10, 0, 0), (20, 0, 1), (21, 0, 2), (900, 0, 3)]


@pytest.mark.parametrize("bucket_s, share_size", [(86_400, 2_000), (86_400, 1), (15, 2)])
def test_ticks_revalue_the_last_position_of_each_account(spark, bucket_s, share_size):
    """However a security is split. Ticks come before positions of the same time."""
    positions = spark.createDataFrame(POSITIONS, "s long, bus_partition int, bus_offset long, account string, quantity long").selectExpr(
        "*", "timestamp_seconds(s) AS bus_time", "'X' AS cusip", "'S1' AS sub_account")
    ticks = spark.createDataFrame(TICKS, "s long, bus_partition int, bus_offset long").selectExpr(
        "*", "timestamp_seconds(s) AS bus_time", "'X' AS cusip", "CAST(100 AS DECIMAL(24,16)) AS price")
    found = valuation.revalue_accounts_on_tick(positions, ticks, bucket_s * 1_000_000, share_size=share_size)
    assert sorted((r.bus_offset, r.account or "", r.quantity, int(r.market_value)) for r in found.collect()) == [
        (1, "A", 1, 100), (1, "B", 2, 200), (2, "A", 4, 400), (2, "B", 2, 200), (3, "", 5, 500), (3, "A", 4, 400), (3, "B", 2, 200)]
