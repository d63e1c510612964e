"""Deduplication on multiple unique keys, where the earliest accepted row wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    spark_partition_id,
    xxhash64,
)

from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.operators.running import with_running_totals
from ledgerwatch.operators.sweep import (
    StatefulPredicate,
    range_partition_and_sort,
    estimate_partition_count,
    apply_stateful_predicate,
)
from ledgerwatch.session import get_max_task_rows
from ledgerwatch.sources.scratch import (
    snapshot_with_count,
    snapshot,
    snapshot_by_partition,
)

_SMALL_PARTITION_COUNT = 8
"""Up to this many partitions, a sequential scan takes fewer jobs than finding conflict chains."""


def deduplicate_on_any_key(
    df: DataFrame, keys: Sequence[str], order_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that share no key value with an earlier accepted row.

    A rejected row does not reserve its keys, so one result can depend on a whole chain of earlier
    ones: of (1, A), (1, B), (2, B) the first and the third are accepted. Aggregations resolve
    most rows: a row that comes first on all its keys is accepted, and every row that shares a
    key with it is rejected. Only long conflict chains remain. Independent chains are processed
    in parallel, and a chain too long for one task is processed in sequential steps.

    Args:
        keys: Non-null columns that must each be unique among the accepted rows.
        order_col: The column that gives the arrival order, unique within a scope.
        scope: Columns that split the rows into independently deduplicated groups.

    Returns:
        The scope, order and key columns of the accepted rows.
    """
    pending_df = df.select(*scope, order_col, *keys)
    accepted_dfs = []
    while True:
        accepted_dfs.append(
            snapshot(_filter_first_on_all_keys(pending_df, keys, order_col, scope))
        )
        previous_df = pending_df
        pending_df, pending_count = snapshot_with_count(
            _exclude_accepted_keys(pending_df, accepted_dfs[-1], keys, scope)
        )
        if (
            pending_count <= get_max_task_rows(df.sparkSession)
            or 2 * pending_count > previous_df.count()
        ):
            break

    num_partitions = estimate_partition_count(df, pending_count)
    if num_partitions > _SMALL_PARTITION_COUNT:
        accepted_dfs += _deduplicate_in_steps(
            _assign_conflict_chains(pending_df, keys, order_col, scope),
            keys,
            order_col,
            scope,
        )
    elif num_partitions > 1:
        step_cols = {
            "_chain": lit(0),
            "_step": spark_partition_id(),
            "_asked_until": lit(num_partitions),
        }
        single_chain_df = range_partition_and_sort(
            pending_df, num_partitions, [*scope, order_col]
        ).withColumns(step_cols)
        accepted_dfs += _deduplicate_in_steps(single_chain_df, keys, order_col, scope)
    elif pending_count:
        accepted_dfs.append(
            snapshot(
                _deduplicate_partitions(pending_df.coalesce(1), keys, order_col, scope)
            )
        )
    return union_all(accepted_dfs)


def _filter_first_on_all_keys(
    df: DataFrame, keys: Sequence[str], order_col: str, scope: Sequence[str]
) -> DataFrame:
    """Return the rows that come first on every key. Only duplicated values are joined back."""
    earliest_df = df
    for key in keys:
        first_order = expr(f"if(count(*) > 1, min({order_col}), NULL) AS _first")
        earliest_df = lookup_join(
            earliest_df,
            df.groupBy(*scope, key).agg(first_order).dropna(),
            [*scope, key],
        )
        earliest_df = earliest_df.filter(
            f"_first IS NULL OR _first = {order_col}"
        ).drop("_first")
    return earliest_df


def _exclude_accepted_keys(
    df: DataFrame, accepted_df: DataFrame, keys: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    for key in keys:
        df = lookup_join(
            df, accepted_df.select(*scope, key), [*scope, key], "left_anti"
        )
    return df


def _deduplicate_in_steps(
    df: DataFrame, keys: Sequence[str], order_col: str, scope: Sequence[str]
) -> list[DataFrame]:
    """Deduplicate each `_step` in order, partitioned by chain, and return its accepted rows.

    A step reads only the previously accepted rows whose keys it or a later step needs.
    """
    step_results: list[tuple[DataFrame, int]] = []
    for step, step_df in snapshot_by_partition(df, "_step").items():
        num_partitions = estimate_partition_count(step_df, step_df.count())
        if prior_dfs := [
            accepted_df
            for accepted_df, last_needed_step in step_results
            if last_needed_step >= step
        ]:
            step_df = _exclude_accepted_keys(
                step_df,
                union_all(prior_dfs).filter(f"_asked_until >= {step}"),
                keys,
                scope,
            )
        accepted_df = snapshot(
            _deduplicate_partitions(
                step_df.repartition(num_partitions, "_chain"), keys, order_col, scope
            )
        )
        step_results.append(
            (accepted_df, accepted_df.agg(F.max("_asked_until")).first()[0] or 0)
        )
    return [
        accepted_df.select(*scope, order_col, *keys) for accepted_df, _ in step_results
    ]


def _assign_conflict_chains(
    df: DataFrame, keys: Sequence[str], order_col: str, scope: Sequence[str]
) -> DataFrame:
    """Add each row's `_chain`, its `_step`, and the last step that needs its keys (`_asked_until`).

    Chains are the connected components of the graph in which each row links its key values.
    A hash collision is harmless: it only puts two chains in the same task.
    """
    first_hash, *other_hashes = (xxhash64(lit(key), *scope, key) for key in keys)
    edges_df = df.select(
        first_hash.alias("a"), explode(array(*other_hashes)).alias("b")
    )
    chains_df = connected_components(edges_df).toDF("_node", "_chain")
    chained_df = snapshot(
        lookup_join(df.withColumn("_node", first_hash), chains_df, ["_node"]).drop(
            "_node"
        )
    )
    numbered_df = with_running_totals(
        chained_df, ["_chain"], [*scope, order_col], sums={"_step": lit(1)}
    )
    step = expr(f"(_step - 1) div {get_max_task_rows(df.sparkSession)}")
    steps_df = snapshot(numbered_df.withColumn("_step", step))

    result_df = steps_df.withColumn("_asked_until", col("_step"))
    for key in keys:
        last_key_step = expr("nullif(max(_step), min(_step)) AS _last")
        result_df = lookup_join(
            result_df,
            steps_df.groupBy(*scope, key).agg(last_key_step).dropna(),
            [*scope, key],
        )
        last_needed_step = greatest("_asked_until", "_last")
        result_df = result_df.withColumn("_asked_until", last_needed_step).drop("_last")
    return result_df


def _deduplicate_partitions(
    df: DataFrame, keys: Sequence[str], order_col: str, scope: Sequence[str]
) -> DataFrame:
    """Deduplicate each partition independently. Partitions must not share any key value."""
    sorted_df = df.sortWithinPartitions(*scope, order_col)
    flagged_df = apply_stateful_predicate(
        sorted_df,
        lambda: _make_dedup_predicate(len(keys)),
        [*keys, *scope],
        "_accepted",
    )
    return flagged_df.filter("_accepted").drop("_accepted")


def _make_dedup_predicate(key_count: int) -> StatefulPredicate:
    """Build a predicate that accepts or rejects a row given its key values, then its scope values."""
    seen_keys = set()

    def accept_row(*row: object) -> bool:
        row_keys = [
            (key_index, value, row[key_count:])
            for key_index, value in enumerate(row[:key_count])
        ]
        if not seen_keys.isdisjoint(row_keys):
            return False
        seen_keys.update(row_keys)
        return True

    return accept_row
