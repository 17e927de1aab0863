"""Mixing sources to target weights.

Each source's documents are put in a random but fixed order and laid out end to
end, again and again if its target exceeds its size. The mix takes the first
``target`` words of that line, cut into blocks of equal length. A splitting
tree deals the blocks out: at every node, half of the blocks, drawn without
replacement over all sources, go left, so that each output shard gets an exact
number of blocks of every source, distributed as a multivariate hypergeometric
draw. The shards take the source's blocks in turn, none twice, and shuffle what
they took. Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyline.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
LEAST_SPLITS = 6  # levels of the tree at the least: it has 2 ** splits output shards
SHARD_WORDS = 1 << 27  # a shard has this many words at most, beyond the least number of shards
BLOCKS_PER_SHARD = 64
# The documents of a source are laid out in this many parts a shard, so that no task sorts a whole source.
PARTS_PER_SHARD = 16


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def splits_for(docs: DataFrame, shard_words: int = SHARD_WORDS) -> int:
    """Levels of the splitting tree for documents of the given ``size``; the mix has as many words as they have."""
    words = docs.agg(F.sum("size")).first()[0] or 0
    return max(LEAST_SPLITS, (words // shard_words).bit_length())


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of sources (source, source_size): words to take from each.

    Sources in order of their names, null last, get the weights in turn and share
    the total size by them. No target exceeds ``repeats`` times its source; what
    is over goes to the other sources by weight. The targets are then
    min(level x weight, cap) for one level, which is the largest of those that
    follow from assuming that the k most limited sources reach their caps.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(named) - 1, len(weights)) + 1)
    rows = (sizes.withColumn("weight", weight).withColumn("cap", repeats * F.col("source_size"))
            .withColumn("limit", F.col("cap") / F.col("weight")))
    limited = Window.orderBy("limit", F.asc_nulls_last("source"))
    earlier = F.coalesce(F.sum("cap").over(limited.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(limited.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = rows.withColumn("level", (total - earlier) / others)
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size",
                         F.least(level * F.col("weight"), F.col("cap").cast("double")).alias("target"))


def block_quotas(targets: DataFrame, splits: int, blocks: int = BLOCKS_PER_SHARD) -> DataFrame:
    """Add ``words`` (the rounded target), ``quota`` (its blocks) and ``shards`` to ``source_targets``.

    ``shards`` holds the shard that takes each of the source's blocks. The tree
    sees one row a block: 2 ** splits x blocks, and one a source more at most.
    """
    total = F.sum("target").over(Window.partitionBy())
    share = F.round(F.col("target") / total * (blocks << splits)).cast("int")
    quotas = targets.withColumn("words", F.round("target").cast("long")).withColumn(
        "quota", F.when(F.col("words") > 0, F.greatest(share, F.lit(1))).otherwise(0))
    tree = quotas.where("quota > 0").select(
        "source", F.explode(F.sequence(F.lit(1), "quota")).alias("block"), F.lit(0).alias("node"))
    for level in range(splits):
        drawn = Window.partitionBy("node").orderBy(F.xxhash64(F.lit(level), "source", "block"), "source", "block")
        left = 2 * F.row_number().over(drawn) <= F.count("*").over(Window.partitionBy("node"))
        tree = tree.withColumn("left", left).select(
            "source", "block", (2 * F.col("node") + F.when(F.col("left"), 0).otherwise(1)).alias("node"))
    shards = tree.groupBy("source").agg(F.array_sort(F.collect_list("node")).alias("shards"))
    return quotas.join(shards.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")),
                       "left").drop("_source")


def draw(docs: DataFrame, splits: int, blocks: int = BLOCKS_PER_SHARD) -> DataFrame:
    """Which documents the mix takes, how often and into which shards.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words, not null) and ``doc``,
    a struct of whatever is to be carried along. Added are ``source_size``,
    ``target`` and ``draws``, an array of (shard, words): one for each time the
    document is taken, with fewer words than it has only where the source's
    target ends inside it. Documents without words are never taken. The order is
    a hash of doc_id and size, so a rerun makes the same mix; repeated rows take
    neighbouring places, each its own. ``docs`` is read twice.
    """
    docs = docs.withColumn("_order", F.xxhash64("doc_id", "size")).withColumn(
        "_part", F.pmod("_order", F.lit(PARTS_PER_SHARD << splits)))
    parts = docs.groupBy("source", "_part").agg(F.sum("size").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    quotas = block_quotas(source_targets(sizes), splits, blocks)
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias("_source"), F.col("_part").alias("_in"),
                          F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"), "part_size")
    starts = starts.withColumn("part_end", F.col("part_start") + F.col("part_size"))

    def block(place: Column, turn: Column) -> Column:
        start = place + turn * F.col("source_size")
        return F.least(F.floor(start / F.col("words") * F.col("quota")), F.col("quota") - 1).cast("int")

    def shards_from(turn: Column) -> Column:
        first, last = (block(F.col(place), turn) for place in ("part_start", "part_end"))
        return F.slice("shards", first + 1, last - first + 1)

    # Of the source's shards, a part keeps those of the few blocks that it reaches at each turn.
    turns = F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))
    plan = starts.join(quotas, F.col("_source").eqNullSafe(F.col("source"))).drop("source").withColumn(
        "shards", F.when(F.col("quota") > 0, F.transform(turns, shards_from)))
    placed = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_in")))
    inside = Window.partitionBy("_source", "_in").orderBy("_order", "doc_id", "size")
    place = F.col("part_start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")

    def taken(turn: Column) -> Column:
        here = block(F.col("place"), turn) - block(F.col("part_start"), turn)
        rest = F.col("words") - F.col("place") - turn * F.col("source_size")
        return F.struct(F.get(F.get("shards", turn), here).alias("shard"),
                        F.least(F.col("size"), rest).alias("words"))

    times = F.ceil((F.col("words") - F.col("place")) / F.col("source_size")).cast("int")
    draws = F.when((F.col("size") > 0) & (times > 0), F.transform(F.sequence(F.lit(0), times - 1), taken))
    return placed.withColumn("place", place).select(
        "doc_id", "source", "size", "doc", "source_size", "target",
        F.coalesce(draws, F.array().cast("array<struct<shard:int,words:bigint>>")).alias("draws"))


def mix(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mixed corpus: rows of ``docs``, columns unchanged, as often as they are drawn.

    Every shard is a partition of its own, shuffled; their number grows with the
    corpus, so that each has about ``shard_words`` words at most. A document in which its source's
    target ends keeps the words before that point, and ``n_chars`` follows.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    splits = splits_for(sized, shard_words)
    drawn = draw(sized, splits)
    taken = drawn.select("size", "doc", F.posexplode("draws").alias("turn", "taken"))
    # Cut before each run of white space, so that joining the parts restores the text.
    words = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("taken.words") < F.col("size"),
                  F.array_join(F.slice(words, F.lit(1), F.col("taken.words").cast("int")), "")
                  ).otherwise(F.col("doc.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("taken.words") < F.col("size"), F.length(text)).otherwise(
            F.col("doc.n_chars"))
    columns = [changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns]
    shuffled = taken.select(F.col("taken.shard").alias("_shard"), F.xxhash64("turn", "doc.doc_id").alias("_place"),
                            F.struct(*columns).alias("doc"))
    return shuffled.repartitionById(1 << splits, "_shard").sortWithinPartitions("_place").select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words the mix takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", count_words(F.col("text")).alias("size"))
    words = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    sizes = stored(docs, "sizes").withColumn("doc", F.lit(None))
    return draw(sizes, splits_for(sizes)).select(
        "doc_id", "size", "source_size", "target", words.alias("taken"))
