"""Helpers shared by the text operators: saved intermediate tables and exact running totals."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, so that a lost executor never costs more than the current step, and
    lets several readers share one computation. The folder is left for the cluster's own clean-up
    of ``spark.checkpoint.dir``, as Spark's checkpoints are.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of the id as text, modulo ``folds``. A null id is fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def before_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same ``keys`` that sort earlier.

    Rows are dealt out by ranges of (keys, order), each range is summed on its own, and a small
    table with one row per key and range carries the totals across. No key ever meets in one
    task, however many rows it has. ``order`` should be unique within a key.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(df.repartitionByRange(tasks, *keys, *order)
                   .withColumn("_range", F.spark_partition_id()), "ranges")
    groups = [*keys, "_range"]
    sums = ranged.groupBy(*groups).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(groups)],
                         F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    same = [ranged[k].eqNullSafe(starts[f"_k{i}"]) for i, k in enumerate(groups)]
    inside = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (joined.join(starts, same, "left")
            .withColumn(into, F.col("_start") + F.col("_inside"))
            .select(*df.columns, into))
