"""Ordered scans per key that stay parallel when one key is hot.

A running sum, a "next time" or an as-of lookup is naturally a window partitioned by key and
ordered by time. One security holds a large share of all activity, so partitioning by key alone
would put that share into one task. These helpers split every key's rows into time buckets and
partition the window by (key, bucket) instead. What a bucket needs from the rows before it (the
sum so far, the last value seen, the first time of the next bucket) comes from a small table
with one row per key and non-empty bucket, scanned by key; that table grows with the time range,
not with the data volume. It is joined back on (key, bucket), the same keys the bucket window
partitions on, so the large side is shuffled once.

Keys are compared as one struct column, so null key parts form one group, as in ``groupBy``.
The order columns must start with the time column the buckets are cut from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width: ten seconds, for order columns that start with a time in epoch ms. The
# hottest security's bucket then stays small in dense feeds, and a security has at most a few
# thousand buckets a day. Pass the width in the unit of the first order column.
DEFAULT_BUCKET_MS = 10_000

_KEY = "_scan_key"
_BUCKET = "_scan_bucket"


def _bucketed(df: DataFrame, keys: list[str], time_col: str, bucket_width: int) -> DataFrame:
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    return df.withColumn(_KEY, key).withColumn(
        _BUCKET, F.floor(F.col(time_col) / F.lit(bucket_width)).cast("bigint"))


def _by_key() -> Window:
    return Window.partitionBy(_KEY).orderBy(_BUCKET)


def _in_bucket(order: list[str]) -> Window:
    return Window.partitionBy(_KEY, _BUCKET).orderBy(*order)


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                bucket_width: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over this row and every earlier row of its key in
    ``order`` (never reset)."""
    return running_sums(df, keys, order, {out: value}, bucket_width)


def running_sums(df: DataFrame, keys: list[str], order: list[str], values: dict[str, str],
                 bucket_width: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """As :func:`running_sum`, for each ``out: value`` of ``values`` in the same scan."""
    base = _bucketed(df, keys, order[0], bucket_width)
    per_bucket = base.groupBy(_KEY, _BUCKET).agg(*[F.sum(v).alias(f"_sum_{out}") for out, v in values.items()])
    before = _by_key().rowsBetween(Window.unboundedPreceding, -1)
    seed = per_bucket.select(
        _KEY, _BUCKET,
        *[F.coalesce(F.sum(f"_sum_{out}").over(before), F.lit(0).cast("bigint")).alias(f"_seed_{out}") for out in values])
    inside = _in_bucket(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (base.join(seed, [_KEY, _BUCKET])
            .withColumns({out: F.col(f"_seed_{out}") + F.sum(v).over(inside) for out, v in values.items()})
            .drop(_KEY, _BUCKET, *[f"_seed_{out}" for out in values]))


def running_sum_and_next(df: DataFrame, keys: list[str], time_col: str, value: str,
                         sum_out: str, next_out: str,
                         bucket_width: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """For rows with one row per (key, time): adds the running sum of ``value`` up to this time
    and the key's next time (null for its last row)."""
    base = _bucketed(df, keys, time_col, bucket_width)
    per_bucket = base.groupBy(_KEY, _BUCKET).agg(
        F.sum(value).alias("_bucket_sum"), F.min(time_col).alias("_bucket_first"))
    before = _by_key().rowsBetween(Window.unboundedPreceding, -1)
    seed = per_bucket.select(
        _KEY, _BUCKET,
        F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0).cast("bigint")).alias("_seed"),
        F.lead("_bucket_first").over(_by_key()).alias("_next_bucket_first"))
    inside = _in_bucket([time_col])
    running = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (base.join(seed, [_KEY, _BUCKET])
            .withColumn(sum_out, F.col("_seed") + running)
            .withColumn(next_out, F.coalesce(F.lead(time_col).over(inside),
                                             F.col("_next_bucket_first")))
            .drop(_KEY, _BUCKET, "_seed", "_next_bucket_first"))


def running_sum_and_previous(df: DataFrame, keys: list[str], order: list[str], value: str,
                             sum_out: str, carried: str, previous_out: str,
                             bucket_width: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Adds the running sum of ``value`` up to this row and ``previous_out``: the column
    ``carried`` of the key's row before this one (null for its first row)."""
    base = _bucketed(df, keys, order[0], bucket_width)
    boxed = F.struct(F.col(carried).alias("v"))
    per_bucket = base.groupBy(_KEY, _BUCKET).agg(
        F.sum(value).alias("_bucket_sum"),
        F.max_by(boxed, F.struct(*[F.col(c) for c in order])).alias("_bucket_last"))
    before = _by_key().rowsBetween(Window.unboundedPreceding, -1)
    seed = per_bucket.select(
        _KEY, _BUCKET,
        F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0).cast("bigint")).alias("_seed"),
        F.lag("_bucket_last").over(_by_key()).alias("_seed_last"))
    inside = _in_bucket(order)
    running = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (base.join(seed, [_KEY, _BUCKET])
            .withColumn(sum_out, F.col("_seed") + running)
            .withColumn(previous_out, F.coalesce(F.lag(boxed).over(inside), F.col("_seed_last"))["v"])
            .drop(_KEY, _BUCKET, "_seed", "_seed_last"))


def last_before(df: DataFrame, keys: list[str], order: list[str], value: str | Column, out: str,
                bucket_width: int = DEFAULT_BUCKET_MS, inclusive: bool = True) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` of the key in ``order`` up to this row
    (``inclusive``) or strictly before it. ``value`` is typically a struct that is set on one
    side of a tagged union and null on the other, which makes this an as-of join."""
    v = F.col(value) if isinstance(value, str) else value
    base = _bucketed(df.withColumn("_scan_value", v), keys, order[0], bucket_width)
    order_key = F.struct(*[F.col(c) for c in order])
    per_bucket = base.groupBy(_KEY, _BUCKET).agg(
        F.max_by("_scan_value", F.when(F.col("_scan_value").isNotNull(), order_key))
        .alias("_bucket_last"))
    before = _by_key().rowsBetween(Window.unboundedPreceding, -1)
    seed = per_bucket.select(
        _KEY, _BUCKET, F.last("_bucket_last", ignorenulls=True).over(before).alias("_seed"))
    upto = Window.currentRow if inclusive else -1
    inside = F.last("_scan_value", ignorenulls=True).over(
        _in_bucket(order).rowsBetween(Window.unboundedPreceding, upto))
    return (base.join(seed, [_KEY, _BUCKET])
            .withColumn(out, F.coalesce(inside, F.col("_seed")))
            .drop(_KEY, _BUCKET, "_seed", "_scan_value"))


def last_of_each(df: DataFrame, keys: list[str], order: list[str], values: dict[str, str], first: str,
                 first_out: str, bucket_width: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Adds, for each ``out: value`` of ``values``, the key's last non-null value up to this row,
    and ``first_out``: the column ``first`` of the key's first row."""
    base = _bucketed(df, keys, order[0], bucket_width)
    order_key = F.struct(*[F.col(c) for c in order])
    per_bucket = base.groupBy(_KEY, _BUCKET).agg(
        F.min_by(first, order_key).alias("_bucket_first"),
        *[F.max_by(v, F.when(F.col(v).isNotNull(), order_key)).alias(f"_bucket_{out}") for out, v in values.items()])
    before = _by_key().rowsBetween(Window.unboundedPreceding, -1)
    seed = per_bucket.select(
        _KEY, _BUCKET, F.first("_bucket_first").over(_by_key()).alias(first_out),
        *[F.last(f"_bucket_{out}", ignorenulls=True).over(before).alias(f"_seed_{out}") for out in values])
    inside = _in_bucket(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (base.join(seed, [_KEY, _BUCKET])
            .withColumns({out: F.coalesce(F.last(v, ignorenulls=True).over(inside), F.col(f"_seed_{out}")) for out, v in values.items()})
            .drop(_KEY, _BUCKET, *[f"_seed_{out}" for out in values]))


def greatest_upto(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                  bucket_width: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Adds ``out``: the key's greatest non-null ``value`` up to this row."""
    base = _bucketed(df, keys, order[0], bucket_width)
    per_bucket = base.groupBy(_KEY, _BUCKET).agg(F.max(value).alias("_bucket_max"))
    before = _by_key().rowsBetween(Window.unboundedPreceding, -1)
    seed = per_bucket.select(_KEY, _BUCKET, F.max("_bucket_max").over(before).alias("_seed"))
    inside = F.max(value).over(_in_bucket(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (base.join(seed, [_KEY, _BUCKET])
            .withColumn(out, F.greatest(inside, F.col("_seed")))
            .drop(_KEY, _BUCKET, "_seed"))
