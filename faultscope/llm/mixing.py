"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words. The whole mix is cut into blocks of equally many
words, which are seats: sources win them by the highest quotients of their targets, and the shards
of a source win the source's blocks by the highest quotients of their sizes. A shard then fills its
blocks from its documents in a seeded order, from a seeded first block on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm.common import free_names, read_table, words
from faultscope.session import cut_lineage

# Up to this many sources (one short row each), their table is broadcast; beyond it, it is joined by shuffle.
BROADCAST_SOURCES = 100_000


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str], order: list[str]) -> DataFrame:
    """Add ``blocks``: each party's share of the group's ``seats`` by Sainte-Laguë.

    The nth seat of a party has the quotient votes / (2n - 1), and the highest quotients win. With
    P parties, the winning divisor is within a factor 1 ± P / (2 * seats) of the proportional one, so a
    party's result lies that near its exact share. Only the quotients in that range are compared,
    about three for each party, however many seats there are. Ties go to the first in ``order``.
    """
    group = Window.partitionBy(*within)
    share = parties.withColumn("exact", F.coalesce(F.col(seats) * F.col(votes) / F.nullif(
        F.sum(votes).over(group), F.lit(0)), F.lit(0.0)))
    reach = F.coalesce(F.col("exact") * F.count("*").over(group) / (2 * F.nullif(F.col(seats), F.lit(0))), F.lit(0.0)) + 1.5
    ranged = share.withColumn("sure", F.greatest(F.lit(0), F.ceil(F.col("exact") - reach)).cast("long")).withColumn(
        "most", F.floor(F.col("exact") + reach).cast("long") + 1)
    left = ranged.withColumn("open", F.col(seats) - F.sum("sure").over(group))
    rivals = left.withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("most"))))
    best = Window.partitionBy(*within).orderBy(F.desc(F.col(votes) / (2 * F.col("seat") + 1)), *order, "seat")
    won = rivals.withColumn("won", (F.row_number().over(best) <= F.col("open")) & (F.col(votes) > 0))
    return won.groupBy(*parties.columns).agg((F.first("sure") + F.count_if("won")).alias("blocks"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target) from documents' (source, size).

    Sources in code-point order, NULL last, take the ``weights`` in turn. They share ``share`` times
    all words by weight. No target exceeds ``max_repeats`` times its source; what is over goes to the
    others by weight. In the order of limit / weight, that fills sources up to their limits until the
    rest can take equal parts for each unit of weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = (totals.withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * float(max_repeats))
               .withColumn("fill", F.col("limit") / F.col("weight")))
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    all_sources = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(all_sources) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
             ) / F.sum("weight").over(onwards)
    return (limited.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(all_sources))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def overlap(start: Column, end: Column, other_start: Column, other_end: Column) -> Column:
    return F.greatest(F.lit(0), F.least(end, other_end) - F.greatest(start, other_start))


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 16, shard_words: int = 1 << 20, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: the words the mix takes of each.

    Repeats count in ``taken``, which never exceeds ``max_repeats`` times the size. Sources meet
    their targets to within half a block for the source and half a block for each shard. Shards hold
    about ``shard_words`` words, so a source of any size is spread over many tasks. NULL is a source
    of its own. Documents without words have size and taken 0. Repeated rows count as often as they
    occur. Columns of ``docs`` with the result's names are replaced. An empty table gives no rows.
    """
    docs = docs.drop(*({"size", "source_size", "target", "taken"} - {id_col, source_col}))
    own = docs.columns
    names = free_names([*own, "source", "size", "source_size", "target", "taken"], "_source", "_shard", "_shards",
                       "_order", "_end", "_blocks", "_shard_size", "_seats")
    source, shard, shards, order, end, blocks, shard_size, seats = names
    sized = docs.withColumn("size", F.coalesce(size.cast("long"), F.lit(0).cast("long"))).withColumn(
        order, F.xxhash64(F.lit(seed), F.col(id_col), F.col("size")))

    targets = source_targets(sized.select(F.col(source_col).alias("source"), "size"), weights, share, max_repeats)
    votes = targets.withColumn("seats", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    won = apportion(votes, "target", "seats", [], [F.col("source").asc_nulls_last()])
    won = cut_lineage(won).select(F.col("source").alias(source), "source_size", "target", F.col("blocks").alias(seats),
                     F.ceil(F.col("source_size") / shard_words).alias(shards))
    small = won.count() <= BROADCAST_SOURCES
    placed = sized.join(F.broadcast(won) if small else won, F.col(source_col).eqNullSafe(F.col(source))).withColumn(
        shard, F.pmod(F.col(order), F.greatest(F.col(shards), F.lit(1))))

    shard_votes = (placed.groupBy(source, shard, seats).agg(F.sum("size").alias(shard_size)))
    quotas = apportion(shard_votes, shard_size, seats, [source], [F.col(shard)]).select(
        F.col(source).alias("q_source"), F.col(shard).alias("q_shard"), shard_size, F.col("blocks").alias(blocks))
    queue = Window.partitionBy(source, shard).orderBy(F.xxhash64(F.lit(seed + 1), F.col(order)), id_col)
    lined = placed.withColumn(end, F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, 0)))
    met = lined.join(quotas, F.col(source).eqNullSafe(F.col("q_source")) & (F.col(shard) == F.col("q_shard")))

    whole = F.greatest(F.col(shard_size), F.lit(1))
    wanted = F.least(F.col(blocks) * block_words, F.col(shard_size) * max_repeats)
    first = F.pmod(F.xxhash64(F.lit(seed), F.col(source), F.col(shard)), F.ceil(whole / block_words)) * block_words
    rest = wanted % whole
    start = F.col(end) - F.col("size")
    taken = (F.floor(wanted / whole) * F.col("size") + overlap(start, F.col(end), first, F.least(first + rest, whole))
             + overlap(start, F.col(end), F.lit(0), first + rest - whole))
    return met.withColumn("taken", taken.cast("long")).select(*own, "size", "source_size", "target", "taken")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mixture of all sources takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", "source", F.array_size(words("text")).alias("n_words"))
    return mix_sources(counted, F.col("n_words")).select("doc_id", "size", "source_size", "target", "taken")
