"""Position limits: where an account's running position in a security goes beyond its limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import window_end_ms
from ledgerline.operators import ordered
from ledgerline.operators.holdings import LEG_ORDER

LIMIT, LEG = 0, 1
# One account's legs are few, so its scans use wide time buckets.
ACCOUNT_BUCKET_MS = 600_000


def with_limit(legs: DataFrame, limits: DataFrame) -> DataFrame:
    """Legs with ``max_quantity``: the account's limit in force at the leg's time, the setting
    with the greatest (set_at, limit_id) up to then. It is null before the first setting and
    where a setting lifts the limit. Legs without an account have no limit and are left out."""
    leg = F.struct("cusip", *LEG_ORDER, "quantity")
    leg_rows = legs.where(F.col("account").isNotNull()).select(
        "account", (F.col("event_time") * F.lit(1000)).alias("t"), F.lit(LEG).alias("side"),
        F.lit(0).cast("bigint").alias("limit_id"),
        F.lit(None).cast("struct<max_quantity:bigint>").alias("setting"), leg.alias("leg"))
    limit_rows = limits.select(
        "account", F.unix_micros("set_at").alias("t"), F.lit(LIMIT).alias("side"), "limit_id",
        F.struct("max_quantity").alias("setting"),
        F.lit(None).cast(leg_rows.schema["leg"].dataType).alias("leg"))
    found = ordered.last_before(leg_rows.unionByName(limit_rows), ["account"],
                                ["t", "side", "limit_id"], "setting", "in_force",
                                ACCOUNT_BUCKET_MS * 1000)
    return found.where(F.col("side") == F.lit(LEG)).select(
        "account", "leg.*", F.col("in_force.max_quantity").alias("max_quantity"))


def limit_crossings(limited: DataFrame, size_ms: int) -> DataFrame:
    """Windows in which a position crosses its limit: ``cusip, account, window_end, crossings,
    crossed_at, position, max_quantity``, the last three from the window's first crossing.

    ``limited`` comes from :func:`with_limit`. A leg crosses if the absolute position after it is
    greater than its limit, and the one after the leg before it was within that leg's own limit.
    """
    scanned = ordered.running_sum_and_previous(limited, ["cusip", "account"], LEG_ORDER, "quantity",
                                               "position", "max_quantity", "previous_limit", ACCOUNT_BUCKET_MS)
    over = F.abs("position") > F.col("max_quantity")
    was_over = F.abs(F.col("position") - F.col("quantity")) > F.col("previous_limit")
    crossed = scanned.where(over & ~F.coalesce(was_over, F.lit(False)))
    first = F.min_by(F.struct("event_time", "position", "max_quantity"), F.struct(*LEG_ORDER))
    return (crossed.groupBy("cusip", "account", window_end_ms("event_time", size_ms).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("crossings"), first.alias("first"))
            .select("cusip", "account", "window_end", "crossings",
                    F.col("first.event_time").alias("crossed_at"), "first.position",
                    "first.max_quantity"))
