"""Mixing sources to target weights into shuffled shards, in built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerwatch.llm.expressions import make_struct
from ledgerwatch.llm.frames import (
    DOC_KEY_COLUMNS,
    build_doc_keys,
    pack_columns,
    unpack_columns,
    to_isolated_session,
)
from ledgerwatch.llm.splitting_tree import allocate_quotas
from ledgerwatch.llm.words import word_count
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.running import with_running_totals
from ledgerwatch.session import rebind_to_session
from ledgerwatch.sources.scratch import snapshot


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold. Sizes are numbers of words.

    Attributes:
        weights: The weight of each source by name, where a source not named gets 0; or a list
            that is repeated over the sources in code point order, null last.
        share: The size of the mix, as a share of the size of all documents.
        max_epochs: No source or document is taken more often. What a source cannot give is
            shared among the others by weight.
        block_docs: About how many documents are drawn together as a block.
        shard_words, min_shards: The largest size of an average shard, and their least number.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    share: float = 1.0
    max_epochs: int = 3
    block_docs: int = 64
    shard_words: int = 32_000_000
    min_shards: int = 16
    seed: int = 0

    def weight(self) -> Column:
        """The weight of a `source` that is `number` in order, from 1."""
        if not isinstance(self.weights, Mapping):
            cycle = lit([float(weight) for weight in self.weights])
            return cycle[((col("number") - 1) % len(self.weights)).cast("int")]
        cases = when(lit(False), 0.0)
        for name, weight in self.weights.items():
            cases = cases.when(col("source").eqNullSafe(name), float(weight))
        return cases.otherwise(0.0)


@dataclass(frozen=True)
class MixPlan:
    """Where each document goes.

    Attributes:
        documents: One row per distinct document: its identity, `doc_id`, `source`, `copies`
            (input rows), `size`, `source_size`, `target` (its source's) and `draws`, the `epoch`
            and `shard` of each time that it is taken.
    """

    documents: DataFrame
    shard_count: int

    def report(self) -> DataFrame:
        """One row per input row, with the words `taken` from it and the `shards` they go to."""
        return self.documents.selectExpr(
            "*", "explode(sequence(1, copies))"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * array_size(draws) AS taken",
            "source",
            "draws.shard AS shards",
        )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> MixPlan:
    """Decide how often each document is taken, and into which shards.

    A source's documents are dealt into blocks. Its target then fixes an exact quota of blocks:
    all of them once for each whole epoch, and for the rest a permuted selection, whose last block
    is thinned so that the source misses its target by at most half a document. A splitting tree
    shares the quotas among the shards, and each shard draws its own stretch of the permuted blocks.

    The plan depends only on the rows and the recipe, not on their order or partitions. A null
    source is a source like any other and a null text has size 0. Rows that agree in `doc_id`,
    `source` and `text` are taken together, like one document. A source without words gives
    nothing, and an empty table gives an empty plan. A text of any length is taken whole or not
    at all, so a very long one can leave its source further from the target.

    Args:
        docs: `doc_id`, `source` and `text`; other columns are ignored.
    """
    sized = docs.select(
        "doc_id", *build_doc_keys(), "source", word_count("text").alias("size")
    )
    units = snapshot(
        to_isolated_session(sized)
        .groupBy(*sized.columns)
        .agg(count("*").alias("copies"))
    )
    sources, mix_words = _compute_source_targets(units, recipe)
    shard_count = max(recipe.min_shards, math.ceil(mix_words / recipe.shard_words))

    blocks = snapshot(_build_blocks(units, sources, recipe))
    uses = snapshot(_allocate_block_epochs(blocks, recipe))
    drawn = lookup_join(
        blocks, _aggregate_block_draws(uses, shard_count, recipe), ["number", "block"]
    )

    left_out = when(col("wanted") < col("words"), _excluded_doc_indices()).otherwise(
        array()
    )
    documents = drawn.withColumn("left_out", left_out).selectExpr(
        "source",
        "source_size",
        "target",
        "draws",
        "left_out",
        "posexplode(docs) AS (place, doc)",
    )
    kept_draws = (
        "slice(draws, 1, array_size(draws) - int(array_contains(left_out, place)))"
    )
    documents = documents.selectExpr(
        *(f"doc.{name}" for name in (*DOC_KEY_COLUMNS, "doc_id", "copies", "size")),
        "source",
        "source_size",
        "target",
        f"coalesce({kept_draws}, array()) AS draws",
    )
    return MixPlan(
        rebind_to_session(docs.sparkSession, snapshot(documents)), shard_count
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix of `plan_mix`: one partition per shard, each shuffled on its own.

    A row appears once for each time that it is taken, with all its columns and with `shard` and
    `epoch`, which replace input columns of the same name. An empty table stays empty.
    """
    plan = plan_mix(docs, recipe)
    keys = [*DOC_KEY_COLUMNS, "source"]
    taken = plan.documents.filter("array_size(draws) > 0").select(*keys, "draws")
    rows = lookup_join(
        pack_columns(docs, *build_doc_keys(), "source"),
        taken,
        keys,
        "inner",
        match_nulls=True,
    )
    shards = rows.selectExpr("original", "text_key", "inline(draws)")
    shards = shards.repartitionById(plan.shard_count, "shard")
    shuffled = shards.sortWithinPartitions(
        xxhash64(lit(recipe.seed), "epoch", "text_key")
    )
    return unpack_columns(shuffled, {"shard": col("shard"), "epoch": col("epoch")})


def _compute_source_targets(
    units: DataFrame, recipe: MixConfig
) -> tuple[DataFrame, float]:
    """Each source's `number`, size and `target`, and the size that the mix aims at.

    Sources run full in the order of their limit per weight. If those before a source are full,
    the rest share what remains; the highest such share per weight is the true one.
    """
    sources = units.groupBy("source").agg(
        F.sum(expr("size * copies")).alias("source_size"), count("*").alias("units")
    )
    sources = snapshot(sources).withColumns(
        {"all": lit(0), "unnamed": isnull("source")}
    )
    sources = with_running_totals(
        sources, ["all"], ["unnamed", "source"], sums={"number": lit(1)}
    )
    limit = col("source_size") * recipe.max_epochs
    sources = snapshot(sources.withColumns({"weight": recipe.weight(), "most": limit}))
    words, weight = sources.agg(
        F.sum("source_size"), expr("sum(greatest(weight, 0))")
    ).first()
    mix_words = recipe.share * (words or 0)

    filling = with_running_totals(
        sources.filter("weight > 0").withColumn("full_at", expr("most / weight")),
        ["all"],
        ["full_at", "number"],
        sums={"most_so_far": col("most"), "weight_so_far": col("weight")},
    )
    weight_left = greatest((weight or 0.0) - expr("weight_so_far - weight"), "weight")
    level = filling.agg(
        F.max((mix_words - expr("most_so_far - most")) / weight_left)
    ).first()[0]
    target = least(
        col("most").cast("double"), expr("greatest(weight, 0)") * (level or 0.0)
    )
    return sources.withColumn("target", target), mix_words


def _build_blocks(units: DataFrame, sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per block, with its `words` and its `docs` in random order."""
    facts = ["source", "number", "source_size", "target"]
    dealt = lookup_join(
        units, sources.select(*facts, "units"), ["source"], "inner", match_nulls=True
    )
    dealt = dealt.withColumn("luck", xxhash64(lit(recipe.seed), *DOC_KEY_COLUMNS))
    block = expr(f"pmod(luck, ceil(units / {recipe.block_docs})) AS block")
    doc = struct("luck", *DOC_KEY_COLUMNS, "doc_id", "copies", "size")
    return dealt.groupBy(*facts, block).agg(
        F.sum(expr("size * copies")).alias("words"),
        sort_array(collect_list(doc)).alias("docs"),
    )


def _allocate_block_epochs(blocks: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per block and `epoch` in the quota, with the words `wanted` from it that time."""
    luck = xxhash64(lit(recipe.seed), "number", "block")
    shuffled = (
        blocks.filter("target > 0").drop("docs", "source").withColumn("luck", luck)
    )
    summed = with_running_totals(
        shuffled, ["number"], ["luck", "block"], sums={"end": col("words")}
    )
    uses = summed.selectExpr(
        "*", f"explode(sequence(0, {recipe.max_epochs - 1})) AS epoch"
    )
    uses = uses.withColumn(
        "wanted", expr("target - (epoch * source_size + end - words)")
    )
    in_quota = "wanted > 0 OR (epoch + 1) * source_size <= target"
    return uses.filter(in_quota).selectExpr(
        "number", "block", "epoch", "wanted", "number AS colour"
    )


def _aggregate_block_draws(
    uses: DataFrame, shard_count: int, recipe: MixConfig
) -> DataFrame:
    """For each block in use, its `draws` by epoch and the words `wanted` in the last of them."""
    use = ["number", "block", "epoch"]
    shuffled = uses.withColumn("luck", xxhash64(lit(recipe.seed), *use))
    permuted = with_running_totals(
        shuffled, ["colour"], ["luck", *use], sums={"turn": lit(1)}
    )
    quotas = uses.groupBy("colour").agg(count("*").alias("n"))
    turns = allocate_quotas(quotas, shard_count, recipe.seed).selectExpr(
        "shard", "colour", "explode(sequence(first + 1, first + n)) AS turn"
    )
    drawn = permuted.join(snapshot(turns), ["colour", "turn"]).groupBy(
        "number", "block"
    )
    return drawn.agg(
        expr("sort_array(collect_list(struct(epoch, shard))) AS draws"),
        F.min("wanted").alias("wanted"),
    )


def _excluded_doc_indices() -> Column:
    """The places in `docs` to leave out, so that a block's `words` come nearest those `wanted`.

    A document is taken if that misses by less than the documents after it would on their own.
    """

    def decide(state: Column, doc: Column) -> Column:
        words = doc["size"] * doc.copies
        later = state.later - words
        is_taken = words - state.wanted <= greatest(state.wanted - later, lit(0))
        return make_struct(
            wanted=state.wanted - when(is_taken, words).otherwise(0),
            later=later,
            place=state.place + 1,
            out=when(is_taken, state.out).otherwise(
                array_append(state.out, state.place)
            ),
        )

    nothing = array().cast("array<int>")
    start = make_struct(
        wanted=col("wanted"), later=col("words"), place=lit(0), out=nothing
    )
    return aggregate("docs", start, decide).out
