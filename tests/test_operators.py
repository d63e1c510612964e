"""Tests that check the generic operators' large-input code paths against plain Python implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from ledgerwatch.operators.arrivals import compute_earliest_arrivals
from ledgerwatch.operators.bloom import build_bloom_filter, probe_bloom_filter
from ledgerwatch.operators.claims import deduplicate_on_any_key
from ledgerwatch.operators.components import group_by_shared_values
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.quantiles import exact_quantiles
from ledgerwatch.operators.running import (
    asof_join,
    with_running_totals,
    with_rolling_sums,
)
from tests.support import (
    to_multiset,
    make_df,
    get_physical_plan,
    recorded_writes,
    collect_multiset,
    measure_scratch_rows,
)


def minute(number):
    return datetime(2025, 3, 9) + timedelta(minutes=number)


def skewed_keys(rng, count):
    """Generate skewed keys: about a third are 1, a sixth are null and the rest are low-frequency."""
    return [
        rng.choice([1, 1, None, *rng.sample(range(2, 40), 3)]) for _ in range(count)
    ]


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, [(1,), (0,), (None,)], "key bigint")
    lookup_df = make_df(spark, [(1, "one"), (None, "none")], "key bigint, name string")

    assert collect_multiset(lookup_join(df, lookup_df, ["key"])) == to_multiset(
        [(1, "one"), (0, None), (None, None)]
    )
    assert (None, "none") in collect_multiset(
        lookup_join(df, lookup_df, ["key"], match_nulls=True)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) v"
    )
    lookup_df = session.range(30_000).groupBy(expr("id DIV 2 AS key")).count()

    result_df = lookup_join(skewed_df, lookup_df, ["key"], how).groupBy("key").sum()
    result_df.collect()

    assert "skew=true" in get_physical_plan(result_df)


def test_running_totals_carry_across_chunks_of_large_groups(tiny_tasks):
    rng = random.Random(1)
    keys = skewed_keys(rng, 600)
    rows = [(key, n * n, rng.choice([None, -5, 1, n])) for n, key in enumerate(keys)]
    expected = []
    for key, seq, _ in rows:
        window_values = [
            v for k, s, v in rows if k == key and s <= seq and v is not None
        ]
        expected.append(
            (
                seq,
                sum(window_values) if window_values else None,
                max(window_values, default=None),
            )
        )

    totals_df = with_running_totals(
        make_df(tiny_tasks, rows[::-1], "key bigint, seq bigint, value bigint"),
        ["key"],
        ["seq"],
        sums={"total": col("value")},
        peaks={"peak": col("value")},
    )

    assert collect_multiset(totals_df, "seq", "total", "peak") == to_multiset(expected)
    assert "_piece" in get_physical_plan(totals_df)


def test_asof_join_includes_equal_timestamps_and_breaks_ties_by_max_event(tiny_tasks):
    rng = random.Random(2)
    timestamps = [None, *map(minute, range(0, 200, 10))]
    rows, events = [
        [
            (key, rng.choice(timestamps), n)
            for n, key in enumerate(skewed_keys(rng, 200))
        ]
        for _ in range(2)
    ]
    expected = []
    for key, ts, row_id in rows:
        candidates = [
            (t, n) for k, t, n in events if key and ts and t and k == key and t <= ts
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))

    joined_df = asof_join(
        make_df(tiny_tasks, rows, "key bigint, ts timestamp_ntz, row bigint"),
        make_df(tiny_tasks, events, "key bigint, ts timestamp_ntz, event bigint"),
        ["key"],
        "ts",
    )

    assert collect_multiset(joined_df, "row", "latest.event") == to_multiset(expected)


def test_rolling_sums_exclude_window_start(tiny_tasks):
    rng = random.Random(3)
    rows = [(key, minute(rng.randrange(200))) for key in skewed_keys(rng, 400)]
    window_duration = timedelta(minutes=30)
    expected = [
        (key, ts, sum(k == key and ts - window_duration < t <= ts for k, t in rows))
        for key, ts in rows
    ]

    payments_df = make_df(tiny_tasks, rows, "key bigint, ts timestamp_ntz")
    totals_df = with_rolling_sums(
        payments_df, ["key"], "ts", window_duration, {"n": lit(1)}
    )

    assert collect_multiset(totals_df) == to_multiset(expected)


def test_exact_quantiles_interpolate_like_numpy(tiny_tasks):
    rng = random.Random(4)
    rows = [
        (k, Decimal(rng.randrange(-99, 99)) / 100) for k in skewed_keys(rng, 400) if k
    ]
    probabilities = {"low": Decimal("0.25"), "high": Decimal("0.99"), "top": Decimal(1)}

    df = make_df(tiny_tasks, rows, "key bigint, value decimal(15,2)")
    results = exact_quantiles(df, ["key"], "value", probabilities).collect()

    assert len(results) == len({key for key, _ in rows})
    for key, *quantiles in results:
        expected = np.quantile([float(v) for k, v in rows if k == key], [0.25, 0.99, 1])
        assert list(map(float, quantiles)) == pytest.approx(expected)


def test_deduplicate_resolves_long_conflict_chain(spark):
    chain = [(n, n // 2, (n + 1) // 2) for n in range(5000)]

    deduplicated_df = deduplicate_on_any_key(
        make_df(spark, chain, "seq bigint, a bigint, b bigint"), "ab", "seq"
    )

    assert collect_multiset(deduplicated_df) == to_multiset(chain[::2])


def test_deduplicate_resolves_chains_and_hot_keys_across_partitions(tiny_tasks):
    rng = random.Random(5)
    rows = [(0, n, n // 2, (n + 1) // 2, n) for n in range(60)]
    rows += [
        (rng.randrange(2), 60 + n, key or 0, rng.randrange(90), rng.randrange(90))
        for n, key in enumerate(skewed_keys(rng, 150))
    ]
    expected = []
    for row in rows:
        if not any(
            accepted[0] == row[0] and accepted[k] == row[k]
            for accepted in expected
            for k in (2, 3, 4)
        ):
            expected.append(row)

    df = make_df(
        tiny_tasks, rows, "folder bigint, seq bigint, a bigint, b bigint, c bigint"
    )

    assert collect_multiset(
        deduplicate_on_any_key(df, "abc", "seq", ["folder"])
    ) == to_multiset(expected)


def test_deduplicate_pass_count_is_independent_of_chain_count(tiny_tasks):
    pass_counts = []
    for num_chains in (1, 100):
        positions = product(range(40), range(num_chains))
        rows = [
            (n * num_chains + c, 100 * c + n // 2, 100 * c + (n + 1) // 2)
            for n, c in positions
        ]
        df = make_df(tiny_tasks, rows, "seq bigint, a bigint, b bigint")

        with recorded_writes() as plans:
            deduplicated_df = deduplicate_on_any_key(df, "ab", "seq")

        assert collect_multiset(deduplicated_df) == to_multiset(
            row for row in rows if row[0] // num_chains % 2 == 0
        )
        pass_counts.append(sum("decide_partition" in plan for plan in plans))
    assert pass_counts == [2, 2]


def test_finds_connected_components_in_graph_too_large_for_one_task(tiny_tasks):
    members = random.Random(6).sample(range(-500, 500), 400)
    chain = members[:200]
    star = members[200:379]
    pairs = members[379:399]
    isolated_member = members[399]
    edges = [(member, n + step) for n, member in enumerate(chain) for step in (0, 1)]
    edges += [(member, 1000) for member in star * 2]
    edges += [(member, 2000 + n // 2) for n, member in enumerate(pairs)]
    edges += [
        (isolated_member, 3000),
        (isolated_member, 3000),
        (isolated_member, None),
        (chain[0], None),
    ]
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]

    components_df = group_by_shared_values(
        make_df(tiny_tasks, edges, "member bigint, item bigint"), "member", "item"
    )

    assert collect_multiset(components_df) == to_multiset(
        (m, min(component), len(component))
        for component in components
        for m in component
    )


def test_earliest_arrivals_propagate_across_partitions(tiny_tasks):
    rng = random.Random(7)
    hops = [(n, 100 + n, 101 + n, minute(n), n == 0) for n in range(50)]
    hops += [
        (n, *rng.sample(range(30), 2), minute(rng.randrange(20)), rng.random() < 0.05)
        for n in range(50, 150)
    ]
    expected = {}
    for hop_id, source, target, ts, is_start in sorted(
        hops, key=lambda hop: (hop[3], hop[0])
    ):
        if is_start or source in expected and expected[source][1] < ts:
            expected.setdefault(target, (target, ts, hop_id, is_start))

    schema = "hop_id bigint, source bigint, target bigint, ts timestamp_ntz, is_start boolean"

    assert collect_multiset(
        compute_earliest_arrivals(make_df(tiny_tasks, hops, schema))
    ) == to_multiset(expected.values())


def test_bloom_filter_has_no_false_negatives_and_is_smaller_than_input(spark):
    bloom_df = build_bloom_filter(spark.range(0, 40_000, 2), "id")

    matches = (
        probe_bloom_filter(spark.range(40_000), "id", bloom_df, "maybe")
        .filter("maybe")
        .collect()
    )

    counts_by_parity = Counter(row.id % 2 for row in matches)
    assert counts_by_parity[0] == 20_000 and counts_by_parity[1] < 100
    assert bloom_df.count() * len(bloom_df.columns) < 20_000 / 3


def test_empty_bloom_filter_matches_nothing(spark):
    probed_df = probe_bloom_filter(
        spark.range(3), "id", build_bloom_filter(spark.range(0), "id"), "maybe"
    )

    assert collect_multiset(probed_df, "maybe") == to_multiset([(False,)] * 3)


def test_deduplicate_resolves_hot_key_without_python_udf(tiny_tasks):
    df = make_df(
        tiny_tasks, [(n, 1, n) for n in range(500)], "seq bigint, a bigint, b bigint"
    )

    with recorded_writes() as plans:
        deduplicated_df = deduplicate_on_any_key(df, ["a", "b"], "seq")

    assert collect_multiset(deduplicated_df, "seq") == to_multiset([(0,)])
    assert plans and "MapInArrow" not in "".join(
        [*plans, get_physical_plan(deduplicated_df)]
    )


def test_deduplicate_has_bounded_write_amplification_on_conflict_chain(tiny_tasks):
    chain = [(n, n // 2, (n + 1) // 2) for n in range(200)]
    df = make_df(tiny_tasks, chain, "seq bigint, a bigint, b bigint")
    keys = ["a", "b"]

    actual, rows_written = measure_scratch_rows(
        tiny_tasks, lambda: collect_multiset(deduplicate_on_any_key(df, keys, "seq"))
    )

    assert actual == to_multiset(chain[::2]) and rows_written <= 3 * len(chain)
