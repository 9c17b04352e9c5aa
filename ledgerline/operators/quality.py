"""Data-quality reports over the landed feeds and the typed orders.

All are aggregations with a partial step before the shuffle, or plain filters, so they scale
with the feeds and never gather a feed partition or a key in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_hour

# Out-of-order allowance of the live order stream: orders may lag their arrival by this much.
LATENESS_ALLOWANCE_MS = 55_000


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order ids found in two or more distinct bus records (producer resends):
    ``order_id, copies, first_arrival, last_arrival``. Null ids are left out."""
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("bus_time").alias("first_arrival"),
                 F.max("bus_time").alias("last_arrival"))
            .where(F.col("copies") >= 2))


def late_orders(orders: DataFrame, allowance_ms: int = LATENESS_ALLOWANCE_MS) -> DataFrame:
    """Orders whose JSON timestamp lags their arrival by more than the allowance (timestamps of
    0 or in seconds included). A lag beyond 64 bits is given as the largest number they hold."""
    arrival = F.unix_millis("bus_time")
    lag = arrival.cast("decimal(20,0)") - F.col("event_time").cast("decimal(20,0)")
    return (orders.select("bus_partition", "bus_offset", "order_id", "cusip", "event_time",
                          arrival.alias("arrival_time"),
                          F.least(lag, F.lit(2 ** 63 - 1).cast("decimal(21,0)")).cast("bigint").alias("lateness_ms"))
            .where(F.col("lateness_ms") > F.lit(allowance_ms)))


def allocated_quantity(allocations: str = "allocations"):
    """Sum of the allocation quantities of an order, unsigned, 64-bit (0 for an empty list)."""
    return F.aggregate(allocations, F.lit(0).cast("bigint"),
                       lambda acc, a: acc + a["quantity"].cast("bigint"))


def order_quantity_breaks(orders: DataFrame) -> DataFrame:
    """Orders whose stated quantity differs from the sum of their allocations."""
    return (orders.select("bus_partition", "bus_offset", "order_id", "cusip",
                          F.col("quantity").alias("order_quantity"),
                          allocated_quantity().alias("allocated_quantity"))
            .where(F.col("order_quantity").cast("bigint") != F.col("allocated_quantity")))


def rejected_record_counts(*records: DataFrame) -> DataFrame:
    """Per topic and UTC hour of arrival: distinct bus records and how many were rejected.
    Each input is a ``*_records`` frame (one row per distinct record, with ``accepted``)."""
    verdicts = None
    for r in records:
        part = r.select("topic", "bus_time", "accepted")
        verdicts = part if verdicts is None else verdicts.unionByName(part)
    return (verdicts.groupBy("topic", utc_hour("bus_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected")))


def landing_completeness(*feeds: DataFrame) -> DataFrame:
    """Per (topic, bus_partition) of the stored rows: offset range, distinct records, stored
    rows, missing offsets inside the range and repeated (stored more than once) rows.

    Counted in two aggregation steps, offsets first, so no exact distinct count has to hold a
    whole partition's offsets in one place.
    """
    rows = None
    for f in feeds:
        part = f.select("topic", "bus_partition", "bus_offset")
        rows = part if rows is None else rows.unionByName(part)
    per_offset = rows.groupBy("topic", "bus_partition", "bus_offset").agg(
        F.count(F.lit(1)).alias("stored"))
    summary = per_offset.groupBy("topic", "bus_partition").agg(
        F.min("bus_offset").alias("min_offset"), F.max("bus_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("stored").alias("stored_rows"))
    return summary.select(
        "topic", "bus_partition", "min_offset", "max_offset", "records", "stored_rows",
        (F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("records"))
        .alias("missing"),
        (F.col("stored_rows") - F.col("records")).alias("repeated"))


def reconcile_positions(computed: DataFrame, published: DataFrame) -> DataFrame:
    """Keys (cusip, account, sub_account, window_end) where a published account position and
    the position recomputed from orders disagree or one side is missing.

    ``computed`` has ``cusip, account, sub_account, window_end, quantity``; ``published`` is
    typed account-level position records. When a key is published more than once, the last in
    (bus_time, bus_partition, bus_offset) counts. Keys are matched as one struct, so null
    parts match each other. Windows are matched by their last millisecond, which any published
    timestamp can be; an end that 64 bits can't hold is null.
    """
    key_cols = ["cusip", "account", "sub_account", "event_time"]
    computed = computed.withColumn("event_time", F.col("window_end") - F.lit(1))
    pub = (published
           .groupBy(*key_cols)
           .agg(F.max_by("quantity", F.struct("bus_time", "bus_partition", "bus_offset"))
                .alias("published_quantity")))
    left = pub.select(F.struct(*key_cols).alias("k"), "published_quantity")
    right = computed.select(F.struct(*key_cols).alias("k"),
                            F.col("quantity").alias("computed_quantity"))
    both = left.join(right, "k", "full")
    differ = (~F.col("published_quantity").eqNullSafe(F.col("computed_quantity")))
    return both.where(differ).select("k.cusip", "k.account", "k.sub_account",
                                     F.try_add("k.event_time", F.lit(1).cast("bigint")).alias("window_end"),
                                     "published_quantity", "computed_quantity")
