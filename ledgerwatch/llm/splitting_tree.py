"""Allocate exact quotas to shards using a tree of multivariate hypergeometric draws.

Shuffling all items and splitting them into equal shards would give each shard a multivariate
hypergeometric share of every quota. The tree samples those shares directly, bisecting the shard
range at each level, so it never reads the items (Sanders et al., "Efficient parallel random
sampling", 2018). All randomness comes from hashing the seed and the position in the tree.

The categories (`colour`) are also grouped hierarchically. Each group's total quota is allocated
first, and its members' quotas are then allocated to the slots the group received. This bounds the
number of categories in any one draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    xxhash64,
    zip_with,
)

from ledgerwatch.llm.expressions import let, make_struct, total
from ledgerwatch.operators.joins import union_all

_LEVELS_PER_SHUFFLE = 6
_GROUP_SIZE = 256


def allocate_quotas(quotas: DataFrame, shard_count: int, seed: int) -> DataFrame:
    """Split every quota across the shards so that shard sizes differ by at most one.

    Args:
        quotas: Any number of rows with a non-negative category ID `colour` and item count `n`.

    Returns:
        `shard`, `colour`, `first` and `n`: the shard gets the category's items in the range
        `[first, first + n)`. A category's slices are disjoint and cover `[0, quota)`.
    """
    item_count, max_category = quotas.agg(F.sum("n"), F.max("colour")).first()
    base_size, remainder = divmod(item_count or 0, shard_count)
    size_exprs = [
        "int(id) AS shard",
        "0L AS colour",
        f"{base_size}L + int(id < {remainder}) AS n",
    ]
    allocations = quotas.sparkSession.range(shard_count).selectExpr(size_exprs)
    group_widths = [1]
    while group_widths[0] * _GROUP_SIZE <= (max_category or 0):
        group_widths.insert(0, group_widths[0] * _GROUP_SIZE)
    for width in group_widths:
        level_quotas = quotas.groupBy(expr(f"colour div {width} AS colour")).agg(
            F.sum("n").alias("n")
        )
        allocations = _allocate_to_slots(
            allocations, level_quotas, shard_count, seed + width
        )
    return allocations


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement.

    Uses the Gumbel-max trick: the count that maximises log-probability plus Gumbel noise is an
    exact sample, and only ratios of consecutive probabilities are needed. By Hoeffding's bound,
    counts more than `radius` from the mean have a total probability below 1e-21, far below the
    resolution of a random double.
    """
    mean = successes.cast("double") * draws / greatest(population, lit(1))
    radius = 5 * sqrt(least(successes, draws)) + 1
    low = greatest(lit(0), draws + successes - population, floor(mean - radius))
    high = least(successes, draws, ceil(mean + radius))

    def update_argmax(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        candidate = make_struct(key=acc.log_chance - log(-log(uniform)), count=count)
        log_numerator = log((successes - count).cast("double") * (draws - count))
        log_denominator = log(
            (count + 1.0) * (population - successes - draws + count + 1)
        )
        best = greatest(acc.best, candidate)
        return make_struct(
            log_chance=acc.log_chance + log_numerator - log_denominator, best=best
        )

    initial = make_struct(
        log_chance=lit(0.0), best=make_struct(key=lit(float("-inf")), count=low)
    )
    return aggregate(sequence(low, high), initial, update_argmax).best["count"]


def _allocate_to_slots(
    slots: DataFrame, quotas: DataFrame, shard_count: int, seed: int
) -> DataFrame:
    """Fill each category group's `n` slots in each shard from the quotas of its members."""
    quota_exprs = [
        f"colour div {_GROUP_SIZE} AS family",
        "struct(colour, 0L AS first, n) AS slice",
    ]
    slot_exprs = ["colour AS family", "struct(shard, n) AS room"]
    nodes = union_all(
        [quotas.selectExpr(quota_exprs), slots.selectExpr(slot_exprs)]
    ).groupBy("family")
    nodes = nodes.agg(
        *(
            sort_array(collect_list(name)).alias(f"{name}s")
            for name in ("slice", "room")
        )
    )
    nodes = nodes.selectExpr("0L AS low", f"{shard_count}L AS high", "slices", "rooms")
    for level in range(1, (shard_count - 1).bit_length() + 1):
        nodes = nodes.select(inline(_split_node(seed))).filter("array_size(slices) > 0")
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition("low")
    return nodes.selectExpr("int(low) AS shard", "inline(slices)").filter("n > 0")


def _split_node(seed: int) -> Column:
    """Split a node into two children, sampling the lower child's share of each category in turn."""
    low = col("low")
    high = col("high")
    slices = col("slices")
    middle = expr("(low + high) div 2")

    def filter_slots(start: Column, stop: Column) -> Column:
        return F.filter(
            "rooms", lambda slot: (slot.shard >= start) & (slot.shard < stop)
        )

    def build_node(start: Column, stop: Column, node_slices: Column) -> Column:
        non_empty = F.filter(node_slices, lambda s: s.n > 0)
        return make_struct(
            low=start, high=stop, slices=non_empty, rooms=filter_slots(start, stop)
        )

    def sample_share(acc: Column, quota_slice: Column) -> Column:
        def append_share(n: Column) -> Column:
            shares = array_append(acc.shares, n)
            return make_struct(
                left=acc.left - quota_slice.n, wanted=acc.wanted - n, shares=shares
            )

        draw_seed = xxhash64(lit(seed), low, high, quota_slice.colour)
        return let(
            sample_hypergeometric(acc.left, quota_slice.n, acc.wanted, draw_seed),
            append_share,
        )

    def build_children(shares: Column) -> Column:
        lower = zip_with(
            slices,
            shares,
            lambda s, n: make_struct(colour=s.colour, first=s.first, n=n),
        )
        upper = zip_with(
            slices,
            shares,
            lambda s, n: make_struct(colour=s.colour, first=s.first + n, n=s.n - n),
        )
        return array(build_node(low, middle, lower), build_node(middle, high, upper))

    item_count = total(slices.n)
    lower_capacity = total(filter_slots(low, middle).n)
    initial = make_struct(
        left=item_count, wanted=lower_capacity, shares=array().cast("array<bigint>")
    )
    return let(aggregate(slices, initial, sample_share).shares, build_children)
