"""Sample and shuffle sources to match target weights, using only built-in Spark functions.

Each source is treated as a stream of words: its documents in random order, repeated for several
epochs. The stream is truncated at the source's target and split into blocks, and each document is
assigned to the block containing its midpoint. As a result, documents are never split, repeat
counts within a source differ by at most one, and each source is within half a document of its
target. The splitting tree allocates each shard a number of blocks per source; the shard takes them
from its own range of a permutation of the source's blocks, then shuffles its documents locally.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm import documents
from viewtrail.llm.offsets import with_cumulative_offsets
from viewtrail.llm.splitting_tree import allocate_shard_quotas
from viewtrail.operators.skew import detect_hot_keys, lookup_join
from viewtrail.runtime import materialize

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_BLOCK_STRIDE = 2**61 - 1
_MAX_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixSettings:
    """Sample ``share`` of the corpus's words, using each document at most ``max_repeats`` times."""

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 4096
    shard_blocks: int = 128
    seed: int = 0


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many times each document is sampled, and its positions in the mix.

    ``docs`` must also have a ``source`` column, and ``weights`` maps each ``source`` to a
    ``weight``. Returns one row per input row, with ``doc_id``, ``source``, ``size`` in words, the
    source's ``source_size`` and ``target``, ``taken`` (words sampled, including repeats),
    ``places`` (the ``shard`` and ``position`` of each copy), and ``text_hash``.

    Null is treated as a regular source. Multiple weights for a source are summed. Sources without
    a positive weight and documents without words are never sampled. Each row counts as a separate
    document, even if its id is null or duplicated. The result is deterministic for a given seed,
    regardless of row order or partitioning.
    """
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            documents.doc_id(),
            documents.text_hash(),
            _source_key(),
            F.regexp_count(documents.text_or_empty(), F.lit(documents.WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = materialize(_compute_source_targets(doc_sizes, weights, settings))
    n_sources, total_blocks = sources.agg(
        F.count("*"), F.zeroifnull(F.sum("quota"))
    ).first()

    id_columns = ["doc_id", "text_hash"]
    doc_offsets = with_cumulative_offsets(
        doc_sizes, "start", "source_key", F.col("size"), id_columns, settings.seed
    )
    if n_sources <= _MAX_BROADCAST_SOURCES:
        doc_offsets = doc_offsets.join(F.broadcast(sources), "source_key")
    else:
        is_hot = detect_hot_keys(doc_sizes, ["source_key"])
        doc_offsets = lookup_join(doc_offsets, sources, ["source_key"], is_hot, "inner")
    doc_offsets = materialize(doc_offsets)

    positions = _assign_shard_positions(
        _sample_copies(doc_offsets, settings),
        _assign_shards(sources, total_blocks, settings),
        settings,
    )
    positions_or_empty = F.coalesce("places", F.array())
    return doc_offsets.join(positions, "row", "left").select(
        "doc_id",
        "source_key.source",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(positions_or_empty)).alias("taken"),
        positions_or_empty.alias("places"),
        "text_hash",
    )


def build_mixed_corpus(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat the rows of ``docs`` as sampled by :func:`mix_sources`, sorted within each shard."""
    copies = mix.select("doc_id", "text_hash", F.inline("places"))
    shards = documents.attach_documents(copies, docs).repartition("shard")
    return shards.sortWithinPartitions("shard", "position").select("document.*")


def cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(cycle))[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def _source_key() -> Column:
    """Return a null-safe join key: structs compare equal even when their fields are null."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per source, with its ``target`` in words and its ``quota`` in blocks.

    This is water-filling in closed form. Sources reach their caps in order of cap-to-weight ratio.
    Assuming that all preceding sources are capped gives each source a candidate level, in words
    per unit weight. The maximum is the level that iteratively redistributing the excess reaches.
    """
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = sources.join(source_weights, "source_key", "left")
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * settings.max_repeats

    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source_key")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    budget = F.sum("source_size").over(window.rowsBetween(first, last)) * settings.share
    capped_words = F.zeroifnull(F.sum(cap).over(window.rowsBetween(first, -1)))
    remaining_weight = F.sum(weight).over(window.rowsBetween(0, last))
    level = F.zeroifnull(F.max("level").over(window.rowsBetween(first, last)))
    return (
        sources.withColumn(
            "level", F.try_divide(budget - capped_words, remaining_weight)
        )
        .select(
            "source_key",
            "source_size",
            (F.row_number().over(window) - 1).alias("source_number"),
            F.least(cap.cast("double"), level * weight).alias("target"),
        )
        .withColumn("quota", F.ceil(F.col("target") / settings.block_words))
    )


def _sample_copies(doc_offsets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per sampled document copy, with its block's ``slot`` in the permutation."""
    repeat = F.explode(F.sequence(F.lit(0), F.lit(settings.max_repeats - 1)))
    midpoint = (
        F.col("repeat") * F.col("source_size") + F.col("start") + F.col("size") / 2
    )
    block = F.least(F.floor(midpoint / settings.block_words), F.col("quota") - 1)
    shift = F.xxhash64(F.lit(settings.seed), "source_key")
    slot = F.pmod(block.cast("decimal(18,0)") * _BLOCK_STRIDE + shift, F.col("quota"))
    return (
        doc_offsets.where("size > 0")
        .withColumn("repeat", repeat)
        .where(midpoint < F.col("target"))
        .withColumn("slot", slot.cast("long"))
    )


def _assign_shards(
    sources: DataFrame, total_blocks: int, settings: MixSettings
) -> DataFrame:
    """Map each ``slot`` of each source to a ``shard``.

    Spark underestimates the size of a table generated from a single row, and would broadcast it
    without the merge hint.
    """
    shard_quotas = allocate_shard_quotas(
        sources, total_blocks, settings.shard_blocks, settings.seed
    )
    slots = F.sequence("first_slot", F.col("first_slot") + F.col("count") - 1)
    return shard_quotas.select(
        "shard", "source_number", F.explode(slots).alias("slot")
    ).hint("merge")


def _assign_shard_positions(
    copies: DataFrame, shards: DataFrame, settings: MixSettings
) -> DataFrame:
    """Randomly order the copies within each shard, and collect the positions of each ``row``."""
    copy_key = ("source_number", "repeat", "start")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(settings.seed), *copy_key), *copy_key
    )
    return (
        copies.join(shards, ["source_number", "slot"])
        .withColumn("position", F.row_number().over(shard_window) - 1)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("shard", "position"))).alias("places")
        )
    )
