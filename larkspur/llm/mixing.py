"""Mixing documents of several sources to target weights.

Everything here is DataFrame work: documents are dealt into blocks, block
quotas are drawn for every source, and the draws are split among the output
shards.  Only the tables of sources and blocks, which have a row for each
32 million words and 512 for each source at most, are ever ranked; documents
are never sorted globally.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.common import materialize

# Least number of blocks of a source; a large one has a block for each ``_BLOCK_WORDS`` words.
BLOCKS = 512
_BLOCK_WORDS = 1 << 25
_SHARD_WORDS = 1 << 27
_LEAST_LEVELS = 6
MOST_REPEATS = 3
# How many blocks of a source are exchanged to meet its target, and how often.
_EXCHANGED = 64
_EXCHANGES = 6
_SEED = 11


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row for each source.

    Sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names by code
    point, null last, and share the total of all sizes by weight.  No target
    exceeds ``MOST_REPEATS`` times its source's size: what is above is shared
    again among the others by weight.  With sources ordered by the size they
    have for each unit of weight, the capped ones come first, so one running
    sum finds them all.
    """
    # The order of names by code point is that of their UTF-8 bytes, which is how Spark compares strings.
    ranked = sizes.withColumn("_weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    by_need = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cap = MOST_REPEATS * F.col("source_size")
    level = (F.sum("source_size").over(everything) - MOST_REPEATS * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum(
        "_weight"
    ).over(onward)
    # The share of one unit of weight once all capped sources are taken out: that of the first source below its cap.
    shares = ranked.withColumn("_level", level).withColumn("_free", F.col("_level") * F.col("_weight") <= cap)
    unit = F.max(F.when(F.col("_free"), F.struct(-F.col("source_size") / F.col("_weight"), "_level"))).over(everything)["_level"]
    return shares.withColumn("_unit", unit).select(
        "source", "source_size", F.least(F.coalesce(F.col("_unit") * F.col("_weight"), cap.cast("double")), cap.cast("double")).alias("target")
    )


def _draw_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` (source, block, block_size, source_size, target) with a column ``copies`` from 0 to ``MOST_REPEATS``.

    Every block of a source is taken as often as its target holds the whole
    source.  The rest of the target goes to blocks in random order until one no
    longer fits.  Then the blocks around that cut are exchanged, or taken once
    more or less, as long as this brings the source nearer to its target.
    """
    own = Window.partitionBy("source")
    order = own.orderBy(F.xxhash64(F.lit(_SEED), "source", "block"), "block")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1)).cast("int")
    dealt = (
        blocks.withColumn("_over", F.sum("block_size").over(order) - (F.col("target") - rounds * F.col("source_size")))
        .withColumn("copies", F.least(rounds + ((F.col("_over") <= 0) & (F.col("source_size") > 0)).cast("int"), F.lit(MOST_REPEATS)))
        .withColumn("_gap", F.col("target") - F.sum(F.col("copies") * F.col("block_size")).over(own))
        .withColumn("_place", F.row_number().over(own.orderBy(F.abs("_over"), "block")))
    )
    entry = F.struct("block", "block_size", "copies")
    settled = dealt.filter(F.col("_place") > _EXCHANGED)
    near_cut = dealt.filter(F.col("_place") <= _EXCHANGED).groupBy("source", "source_size", "target", "_gap").agg(F.sort_array(F.collect_list(entry)).alias("blocks"))
    state = F.struct(F.col("_gap").alias("gap"), "blocks")
    exchanged = F.aggregate(F.sequence(F.lit(1), F.lit(_EXCHANGES)), state, lambda s, _: _exchange(s), lambda s: s["blocks"])
    columns = [*blocks.columns, "copies"]
    return near_cut.select("source", "source_size", "target", F.inline(exchanged)).select(columns).unionByName(settled.select(columns))


def _exchange(state: Column) -> Column:
    """``state`` (gap, blocks) after the one exchange that leaves the smallest gap.

    One block or none is taken once more, and one or none once less.
    """
    nothing = F.array(F.struct(F.lit(-1).alias("block"), F.lit(0).cast("long").alias("block_size"), F.lit(1).alias("copies")))
    blocks = F.concat(nothing, state["blocks"])

    def outcome(more: Column, less: Column) -> Column:
        gap = state["gap"] - more["block_size"] + less["block_size"]
        return F.struct(F.abs(gap).alias("miss"), more["block"].alias("more"), less["block"].alias("less"), gap.alias("gap"))

    added, removed = F.filter(blocks, lambda b: b["copies"] < MOST_REPEATS), F.filter(blocks, lambda b: b["copies"] > 0)
    best = F.array_min(F.transform(added, lambda more: F.array_min(F.transform(removed, lambda less: outcome(more, less)))))

    def apply(change: Column) -> Column:
        def changed(b: Column) -> Column:
            copies = b["copies"] + (b["block"] == change["more"]).cast("int") - (b["block"] == change["less"]).cast("int")
            return F.struct(b["block"].alias("block"), b["block_size"].alias("block_size"), copies.alias("copies"))

        return F.struct(change["gap"].alias("gap"), F.transform(state["blocks"], changed).alias("blocks"))

    # As the only item of an array, the best exchange is found once and not again for each block.
    return F.transform(F.array(best), apply)[0]


def split_among_shards(draws: DataFrame, levels: int) -> DataFrame:
    """``draws`` with a column ``shard`` from 0 to 2**levels - 1.

    The tree starts with all draws in one node.  On each level a node passes a
    random half of its draws to its left child and the rest to its right one,
    which splits the quota of every source as drawing without replacement does
    (a multivariate hypergeometric draw): quotas stay exact, and shards get
    the same number of draws give or take one.
    """
    split = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        order = node.orderBy(F.xxhash64(F.lit(level), "source", "block", "copy"), "source", "block", "copy")
        right = F.row_number().over(order) * 2 > F.count(F.lit(1)).over(node)
        split = split.withColumn("_right", right.cast("int")).withColumn("shard", F.col("shard") * 2 + F.col("_right")).drop("_right")
    return split


def _same_source(left: DataFrame, right: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """Join on ``source``, null included, and further columns."""
    right = right.withColumnsRenamed({name: f"_r_{name}" for name in ("source", *also)})
    same = left["source"].eqNullSafe(right["_r_source"])
    for name in also:
        same = same & (left[name] == right[f"_r_{name}"])
    return left.join(right, same, how).drop(*(f"_r_{name}" for name in ("source", *also)))


def planned_mix(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", levels: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(documents, sources, draws) of the mix of all ``docs``.

    The first has (doc_id, source, block, size) for each row of ``docs``, the
    second (source, blocks, source_size, target) for each source, and the third
    (source, block, copy, shard) for each time that the mix takes a block: a
    document is taken as often as its block.  Sizes are numbers of words.  A
    source without words keeps its documents once.  Equal rows share a block.
    """
    sized = materialize(
        docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    count = F.greatest(F.lit(BLOCKS), F.ceil(F.col("source_size") / _BLOCK_WORDS)).cast("int")
    sources = materialize(source_targets(sources).withColumn("blocks", count), "mix-sources")
    placed = _same_source(sized, sources).withColumn("block", _block_of(F.col("doc_id"), F.col("blocks")))
    blocks = placed.groupBy("source", "block", "source_size", "target").agg(F.sum("size").alias("block_size"))
    taken = materialize(_draw_blocks(blocks).filter("copies > 0"), "mix-blocks")
    draws = taken.select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    if levels is None:
        words = sources.agg(F.sum("target")).first()[0] or 0
        levels = max(_LEAST_LEVELS, ceil(log2(max(words / _SHARD_WORDS, 1))))
    return placed.select("doc_id", "source", "block", "size"), sources, materialize(split_among_shards(draws, levels), "mix-draws")


def _block_of(doc_id: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(_SEED), doc_id), blocks).cast("int")


def taken_words(docs: DataFrame, **columns: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of ``docs``: how many of its words all shards of the mix take."""
    sized, sources, draws = planned_mix(docs, **columns)
    copies = draws.groupBy("source", "block").agg(F.count("shard").alias("copies"))
    return _same_source(_same_source(sized, copies, "block", how="left"), sources).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken")
    )


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", levels: int | None = None
) -> DataFrame:
    """The mixed documents: rows of ``docs``, each as often as the mix takes it, in 2**levels shards.

    By default there are 64 shards, and more where one would exceed some
    hundred million words.  The column ``shard`` is added (an existing one is
    replaced).  Rows of a shard are together and in random order; writing with
    ``partitionBy("shard")`` gives one folder for each.  The same input gives
    the same mix.  Null and empty texts have no words and go with their block;
    a text of any length is taken whole or not at all.
    """
    _, sources, draws = planned_mix(docs, id_column, text_column, source_column, levels)
    per_source = sources.select(F.col("source").alias("_mix_source"), F.col("blocks").alias("_mix_blocks"))
    draws = draws.withColumnsRenamed({name: f"_mix_{name}" for name in ("block", "copy", "shard")}).withColumnRenamed("source", "_mix_of")
    source = F.col(source_column)
    mixed = (
        docs.drop("shard")
        .join(per_source, source.eqNullSafe(F.col("_mix_source")))
        .join(draws, source.eqNullSafe(F.col("_mix_of")) & (_block_of(F.col(id_column), F.col("_mix_blocks")) == F.col("_mix_block")))
    )
    shuffled = F.xxhash64(F.lit(_SEED + 1), F.col(id_column), "_mix_copy")
    return (
        mixed.repartition("_mix_shard")
        .sortWithinPartitions("_mix_shard", shuffled)
        .withColumnRenamed("_mix_shard", "shard")
        .drop("_mix_source", "_mix_blocks", "_mix_of", "_mix_block", "_mix_copy")
    )
