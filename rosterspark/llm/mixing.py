"""Mix sources to target weights by whole blocks of words.

The mix is as long as all documents together. It is cut into equal blocks, and
Sainte-Laguë's method deals these out: each next block goes to the source with
the highest quotient of its target and the odd number that follows its blocks
so far. The same method deals a source's blocks to its shards. A shard then
takes its quota from its documents in seeded order, starting over where the
quota is longer than the shard.

All steps are DataFrame operations. A source of any size is spread over shards
of bounded size, so no window holds more than one shard's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterspark.llm.tables import read, written

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block: the step in which sources and shards are balanced.
BLOCK_WORDS = 32
#: Words of a shard, at most a few times more.
SHARD_WORDS = 1_000_000
#: No text is taken more often than this.
MOST_REPEATS = 3


def apportion(df: DataFrame, votes: str, seats: Column, within: list[str], key: list[str], to: str) -> DataFrame:
    """Add ``to``: how many of ``seats`` each row wins by its votes among the rows equal in ``within``.

    However many seats there are, quotients decide only the last few: with n
    rows, the final divisor lets every row's seats vary by little more than its
    share of n, so all below is granted and only that remainder is ranked.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    share = F.when(F.col("_all") > 0, F.col(votes) / F.col("_all")).otherwise(0.0)
    bounds = df.withColumns({"_n": F.count("*").over(group), "_all": F.sum(votes).over(group), "_seats": seats})
    bounds = bounds.withColumns({
        "_low": F.greatest(F.lit(0), F.ceil(share * (F.col("_seats") - F.col("_n") / 2) - 0.5) - 1).cast("long"),
        "_high": (F.floor(share * (F.col("_seats") + F.col("_n") / 2) + 0.5) + 1).cast("long"),
    })
    bounds = bounds.withColumn("_left", F.col("_seats") - F.sum("_low").over(group))
    ranked = bounds.withColumn("_k", F.explode(F.sequence("_low", "_high"))).withColumn(
        "_place", F.row_number().over(group.orderBy(F.desc(F.col(votes) / (2 * F.col("_k") + 1)), *key, "_k")))
    won = (F.col("_place") <= F.col("_left")) & (F.col("_k") < F.col("_high")) & (F.col(votes) > 0)
    names = [F.first(c).alias(c) for c in df.columns if c not in key]
    return ranked.groupBy(*key).agg(*names, (F.first("_low") + F.sum(won.cast("long"))).alias(to))


def source_targets(sizes: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source its size, and its target: a share by weight, but ``repeats`` times its size at most.

    Weights are 1, 2, 3 and again, by the sources' order with null last. What
    sources at their limit leave goes to the others by weight; the level per
    weight at which everything is given out is the highest that any split into
    sources at their limit and others yields.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sources.withColumn(
        "_weight", F.lit(1) + (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3)
    every = Window.partitionBy(F.lit(0))
    by_limit = every.orderBy(F.col("source_size") / F.col("_weight"), F.asc_nulls_last("source"))
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(repeats * F.col("source_size")).over(earlier), F.lit(0))
    others = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("_level", (F.sum("source_size").over(every) - full) / others)
    level = F.max("_level").over(every)
    return levels.select(
        "source", "source_size",
        F.least(F.col("_weight") * level, (repeats * F.col("source_size")).cast("double")).alias("target"))


def mix_sources(
    df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17,
    block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, repeats: int = MOST_REPEATS,
) -> DataFrame:
    """Per row its key, size, source's size and target, and the words that the mix takes from it.

    A null text has size 0 and gives nothing. Null is a source of its own. Rows
    that repeat a key are taken one by one; other columns play no part. The
    same rows and seed give the same mix, and an empty table an empty one.
    """
    sizes = written(df.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix_sizes")
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    sources = source_targets(sizes, repeats)
    sources = apportion(sources, "target", F.round(total / block_words).cast("long"), [], ["source"], "blocks")
    sources = written(sources.withColumn(
        "shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).cast("long")), "mix_sources")
    named = sources.withColumnRenamed("source", "_source")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    order = F.xxhash64(F.lit(seed), "key")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64(order), "shards"))
    shards = rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("_won"))
    shards = apportion(shards, "shard_size", F.col("_won"), ["source"], ["source", "shard"], "quota")
    shards = written(shards.select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size",
        (F.col("quota") * block_words).alias("quota")), "mix_shards")
    rows = rows.join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    before = F.coalesce(F.sum("size").over(
        Window.partitionBy("source", "shard").orderBy(order, "key", "size").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    rest = F.col("quota") - rounds * F.col("shard_size")
    part = F.least(F.greatest(rest - before, F.lit(0)), "size")
    return rows.select(
        F.col("key").alias(key), "size", "source_size", "target",
        F.least(rounds * F.col("size") + part, repeats * F.col("size")).cast("long").alias("taken"))


def mixed_documents(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The rows of the mix, with the columns of ``df``.

    A document taken more than once is repeated; where the mix takes only part
    of it, its last copy ends with that part. Documents without words, or of
    which nothing is taken, are left out. Of rows that repeat a key, each is taken
    as often as the longest.
    """
    most = F.max(F.struct("size", "taken")).alias("_most")
    taken = mix_sources(df, key, text, source, **options).where("taken > 0").groupBy(F.col(key).alias("_key")).agg(most).select(
        "_key", F.col("_most.size").alias("_size"), F.col("_most.taken").alias("_taken"))
    copies = df.join(taken, df[key].eqNullSafe(F.col("_key"))).withColumn(
        "_before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_taken") - 1, F.col("_size"))))
    left = F.col("_taken") - F.col("_before")
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    part = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    return copies.withColumn(text, F.when(left >= F.col("_size"), F.col(text)).otherwise(part)).select(*df.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes from every document."""
    return mix_sources(read(spark, data_dir, "documents"))
