"""Interleaving sources at target weights, by Pfair scheduling in levels.

A source's documents are cut into turns of about equal size, and a slot holds one turn. With two
sources, Pfair scheduling gives the one with share w its k-th turn at the slot where w times the
slots so far passes k - 1/2, and the other one the slots between. Any number of sources is halved
by weight, again and again, until each stands alone; a source's turn becomes a turn of its half,
and so on up to a slot of the whole. As halves are about even, what each level adds to a source's
distance from its target shrinks quickly. A turn is half a block, so that at every point of the
order each source that still has documents is less than one block away from its share.

A slot follows from the turn's number and the source's halves alone, for any number of sources and
turns. All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import before_totals, saved

#: Characters in a block.
BLOCK_CHARS = 100_000
#: Bits of a source's place among all weights, of the largest weight, and of a half's share.
PLACE_BITS, WEIGHT_BITS, SHARE_BITS = 52, 40, 40


def tempered_shares(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights (source, weight): each source's size to ``power``, so that small sources get
    more than their share of characters. Documents with a null source are one source."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("n"))
    return sizes.select("source", F.pow("n", F.lit(power)).alias("weight"))


def schedule(weights: DataFrame) -> DataFrame:
    """The halves that each source is in: (source, halves), the smallest first.

    ``weights`` has source and a positive weight. Each element tells whether the source is in the
    second half, and the first half's share of both. ``slot_of`` finds slots from them.
    """
    largest = weights.agg(F.max("weight")).first()[0]
    whole = weights.select("source", F.ceil(F.col("weight") / F.lit(largest) * (1 << WEIGHT_BITS)).cast("long").alias("w"))
    placed = saved(before_totals(whole.withColumn("_falling", -F.col("w")), [], ["_falling", "source"], "w", "_before"), "weights")
    total = F.lit(placed.agg(F.sum("w")).first()[0]).cast("double")
    place = F.floor((F.col("_before") + F.col("w") / 2) / total * (1 << PLACE_BITS)).cast("long")
    alone = F.least(F.lit(PLACE_BITS - 1), F.ceil(F.log2(total / F.col("w"))) + 1).cast("int")
    levels = placed.select("source", "w", place.alias("place"), F.explode(F.sequence(F.lit(0), alone)).alias("level")).select(
        "source", "w", "level", F.expr(f"shiftright(place, {PLACE_BITS} - level)").alias("node"),
        F.expr(f"shiftright(place, {PLACE_BITS - 1} - level) % 2 = 1").alias("second"))
    share = F.round(F.col("one") / (F.col("one") + F.col("two")) * (1 << SHARE_BITS))
    nodes = (levels.groupBy("level", "node").agg(F.sum(F.when(~F.col("second"), F.col("w"))).alias("one"), F.sum(F.when(F.col("second"), F.col("w"))).alias("two"))
             .where("one is not null and two is not null")
             .select("level", "node", (F.greatest(F.lit(1), F.least(F.lit((1 << SHARE_BITS) - 1), share)) / (1 << SHARE_BITS)).alias("share")))
    half = F.when(F.col("share").isNotNull(), F.struct((-F.col("level")).alias("order"), "second", "share"))
    return levels.join(nodes, ["level", "node"], "left").groupBy("source").agg(F.array_sort(F.collect_list(half)).alias("halves"))


def slot_of(turn: Column, halves: Column) -> Column:
    """The slot, from 0, of a source's turn, from 0."""
    def above(k: Column, half: Column) -> Column:
        first, second = F.ceil((k + 0.5) / half["share"]) - 1, F.floor((k + 0.5) / (1 - half["share"]))
        return F.when(half["second"], second).otherwise(first).cast("long")

    return F.aggregate(halves, turn.cast("long"), above)


def row_key() -> Column:
    """A hash that tells rows apart by source, id and text; repeated rows share it."""
    return F.xxhash64(F.struct("source", "doc_id", "text"), F.col("source").isNull(), F.col("doc_id").isNull())


def mixed_order(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return for each distinct row of ``docs`` its row_key, doc_id, source, chars and slot.

    Documents in order of slot, then row_key, are the mix: within a source they come in random
    order, and turns of half of ``block_chars`` characters follow the target weights (columns
    source, weight; by default ``tempered_shares``). Nothing is left out or repeated: once a
    source has run out, the others go on at their weights' proportions. Each source that
    ``weights`` doesn't list, null included, gets the smallest weight there.
    """
    if weights is None:
        weights = tempered_shares(docs)
    else:
        least = weights.agg(F.min("weight")).first()[0] or 1.0
        given = weights.select(F.col("source").alias("_named"), "weight")
        sources = docs.select("source").distinct()
        weights = sources.join(given, F.col("source").eqNullSafe(F.col("_named")), "left").select("source", F.coalesce("weight", F.lit(least)).alias("weight"))
    halves = saved(schedule(saved(weights, "weights")), "schedule").select(F.col("source").alias("_named"), "halves")
    rows = (docs.select(row_key().alias("row_key"), "doc_id", "source", (F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
            .groupBy("row_key").agg(F.first("doc_id").alias("doc_id"), F.first("source").alias("source"), F.sum("chars").alias("chars")))
    placed = before_totals(rows, ["source"], ["row_key"], "chars", "_before")
    turn = F.floor(2 * F.col("_before") / block_chars)
    return (placed.join(halves, F.col("source").eqNullSafe(F.col("_named")))
            .select("row_key", "doc_id", "source", "chars", slot_of(turn, F.col("halves")).alias("slot")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows of ``docs``, sorted into the order of ``mixed_order``, with the same columns."""
    order = mixed_order(docs, weights, block_chars).select(F.col("row_key").alias("_row"), F.col("slot").alias("_slot"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.withColumn("_key", row_key()).join(order, F.col("_key") == F.col("_row"))
    return placed.repartitionByRange(tasks, "_slot", "_key").sortWithinPartitions("_slot", "_key").select(*[docs[c] for c in docs.columns])
