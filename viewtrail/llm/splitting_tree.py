"""Allocate blocks from several sources to shards as a full shuffle would, without shuffling them.

The root of a binary tree over the shards holds every source's block quota. Each node samples its
left child's blocks from the multivariate hypergeometric distribution and assigns the rest to its
right child (Sanders et al., "Efficient parallel random sampling", 2018), so both quotas and shard
sizes are met exactly. Each node is stored as one row, with one count per source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.expressions import let, named_struct
from viewtrail.operators.skew import get_shuffle_partitions

_LEVELS_PER_STAGE = 6


def allocate_shard_quotas(
    quotas: DataFrame, total_blocks: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Split each source's ``quota`` across shards of ``shard_blocks``; the last may be smaller.

    ``quotas`` must have one row per ``source_number``, starting at 0, and sum to ``total_blocks``.
    Returns ``shard``, ``source_number`` and the ``count`` of slots allocated to the shard, starting
    at ``first_slot``. A source's slots cover the range [0, quota) exactly once.
    """
    depth = (max(total_blocks - 1, 0) // shard_blocks).bit_length()
    sorted_quotas = F.sort_array(F.collect_list(F.struct("source_number", "quota")))
    nodes = quotas.agg(sorted_quotas["quota"].alias("counts")).select(
        F.lit(0).cast("long").alias("shard"),
        F.lit(1 << depth).cast("long").alias("shards"),
        F.lit(total_blocks).cast("long").alias("blocks"),
        "counts",
        F.transform("counts", lambda count: count * 0).alias("first_slots"),
    )
    children = _split_node(shard_blocks, seed)
    for level in range(1, depth + 1):
        nodes = nodes.select(F.inline(children)).where("blocks > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(get_shuffle_partitions(nodes), "shard")
    allocations = F.posexplode(F.arrays_zip("first_slots", "counts")).alias(
        "source_number", "share"
    )
    return (
        nodes.select("shard", allocations)
        .selectExpr(
            "shard",
            "source_number",
            "share.first_slots first_slot",
            "share.counts count",
        )
        .where("count > 0")
    )


def sample_hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement.

    Uses the Gumbel-max trick: the outcome with the largest log weight plus Gumbel noise follows
    the target distribution, and the weights need no normalising. Outcomes more than ten standard
    deviations from the mean are skipped, since they could never be chosen at double precision.
    """
    success_rate = successes / F.greatest(successes + failures, F.lit(1))
    mean = draws * success_rate
    margin = 10 * F.sqrt(draws * success_rate * (1 - success_rate)) + 30
    low = F.greatest(F.floor(mean - margin), draws - failures, F.lit(0))
    high = F.least(F.ceil(mean + margin), draws, successes)

    def update_best(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        candidate = named_struct(
            score=acc["log_weight"] - F.log(-F.log(uniform)), outcome=outcome
        )
        log_numerator = F.log(successes - outcome) + F.log(draws - outcome)
        log_denominator = F.log(outcome + 1) + F.log(failures - draws + outcome + 1)
        best = F.greatest(acc["best"], candidate)
        return named_struct(
            log_weight=acc["log_weight"] + log_numerator - log_denominator, best=best
        )

    initial = named_struct(
        log_weight=F.lit(0.0),
        best=named_struct(score=F.lit(float("-inf")), outcome=low),
    )
    return F.aggregate(F.sequence(low, high), initial, update_best)["best"]["outcome"]


def _split_node(shard_blocks: int, seed: int) -> Column:
    """Return a node's left and right children as an array of structs."""
    shard = F.col("shard")
    blocks = F.col("blocks")
    first_slots = F.col("first_slots")
    child_shards = F.shiftright("shards", 1)
    left_blocks = F.least(blocks, child_shards * shard_blocks)

    def build_children(left_counts: Column) -> Column:
        left = named_struct(
            shard=shard,
            shards=child_shards,
            blocks=left_blocks,
            counts=left_counts,
            first_slots=first_slots,
        )
        right = named_struct(
            shard=shard + child_shards,
            shards=child_shards,
            blocks=blocks - left_blocks,
            counts=F.zip_with(
                "counts", left_counts, lambda count, left_count: count - left_count
            ),
            first_slots=F.zip_with(
                first_slots, left_counts, lambda slot, left_count: slot + left_count
            ),
        )
        return F.array(left, right)

    return let(
        _sample_multivariate_hypergeometric(
            F.col("counts"),
            blocks,
            left_blocks,
            F.xxhash64(F.lit(seed), shard, child_shards),
        ),
        build_children,
    )


def _sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample a count for each source in order, drawing against all remaining sources combined."""

    def sample_source(acc: Column, count: Column) -> Column:
        remaining = acc["total"] - count

        def update_state(sampled_count: Column) -> Column:
            drawn = F.array_append(acc["drawn"], sampled_count)
            return named_struct(
                total=remaining, draws=acc["draws"] - sampled_count, drawn=drawn
            )

        source_seed = F.xxhash64(seed, F.size(acc["drawn"]))
        return let(
            sample_hypergeometric(count, remaining, acc["draws"], source_seed),
            update_state,
        )

    initial = named_struct(
        total=total, draws=draws, drawn=F.array().cast("array<long>")
    )
    return F.aggregate(counts, initial, sample_source)["drawn"]
