import random
from collections import Counter
from math import comb

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgerwatch.llm.mixing import MixConfig, mix_sources, plan_mix
from ledgerwatch.llm.splitting_tree import allocate_quotas, sample_hypergeometric
from tests.llm.corpus import words_of

SCHEMA = "doc_id bigint, source string, text string"
RECIPE = MixConfig(weights=(1, 2, 3), block_docs=8, min_shards=5)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return {
                **capped,
                **{source: scale * weight for source, weight in weights.items()},
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    counts = {"hot": 500, "Tiny": 3, "b": 90, "é": 60, "c": 25, None: 70}
    sources = [source for source, count in counts.items() for _ in range(count)]
    base_rows = [
        (n, source, "w " * rng.randrange(60)) for n, source in enumerate(sources)
    ]
    return [
        *base_rows,
        (900, "wordless", None),
        (901, "hot", "w " * 4000),
        (None, "b", "x y"),
        base_rows[0],
    ]


@pytest.fixture(scope="module")
def report(spark, rows):
    return plan_mix(spark.createDataFrame(rows, SCHEMA), RECIPE).report().collect()


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("bigint") for n in (30, 12, 21)), col("id")
    )
    counts = dict(spark.range(40_000).groupBy(sample_col).count().collect())

    assert set(counts) <= set(range(3, 13))
    for k in range(3, 13):
        probability = comb(12, k) * comb(18, 21 - k) / comb(30, 21)
        assert counts.get(k, 0) / 40_000 == pytest.approx(probability, abs=0.008)


def test_allocate_quotas_assigns_each_item_once_to_balanced_shards(spark):
    quotas = {0: 3000, 1: 1, 2: 777, 3: 0}
    quotas_df = spark.createDataFrame(list(quotas.items()), "colour bigint, n bigint")
    slices = allocate_quotas(quotas_df, shard_count=70, seed=1).collect()

    items = [(s.colour, s.first + n, s.shard) for s in slices for n in range(s.n)]
    assert sorted(item[:2] for item in items) == [
        (c, n) for c in quotas for n in range(quotas[c])
    ]
    assert set(Counter(shard for *_, shard in items).values()) == {53, 54}
    assert len({s.n for s in slices if s.colour == 2}) > 5


def test_allocate_quotas_is_exact_for_many_sources(spark):
    quotas_df = spark.range(3000).selectExpr(
        "id AS colour", "if(id = 7, 4000, id % 5) AS n"
    )
    slices = allocate_quotas(quotas_df, shard_count=9, seed=1).collect()

    items = [(s.colour, s.first + n, s.shard) for s in slices for n in range(s.n)]
    expected = [
        (source_id, n) for source_id, quota in quotas_df.collect() for n in range(quota)
    ]
    assert sorted(item[:2] for item in items) == expected
    assert set(Counter(shard for *_, shard in items).values()) == {1110, 1111}


def test_sampled_source_sizes_approximate_capped_targets(rows, report):
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes)

    assert Counter(row.doc_id for row in report) == Counter(row[0] for row in rows)
    for row in report:
        sampled_sizes[row.source] += row.taken
        epochs = targets[row.source] / max(sizes[row.source], 1)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert int(epochs) <= len(row.shards) <= min(int(epochs) + 1, 3)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 30
        for source in sizes
        if source != "hot"
    )
    assert abs(sampled_sizes["hot"] - targets["hot"]) <= 2000
    assert sampled_sizes["Tiny"] == 3 * sizes["Tiny"]


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(
    tiny_tasks, rows, report
):
    docs = tiny_tasks.createDataFrame(rows[::-1], SCHEMA).selectExpr(
        "*", "'mine' AS draws"
    )
    mixed = mix_sources(docs.repartition(3), RECIPE).withColumn(
        "task", spark_partition_id()
    )
    mixed = mixed.collect()

    planned = Counter((row.doc_id, shard) for row in report for shard in row.shards)
    assert Counter((row.doc_id, row.shard) for row in mixed) == planned
    assert all(row.task == row.shard and row.draws == "mine" for row in mixed)
    assert sum(a.source != b.source for a, b in zip(mixed, mixed[1:])) > len(mixed) / 2


def test_named_weights_exclude_unlisted_sources(spark):
    docs = spark.createDataFrame(
        [(n, ["a", "b", None][n % 3], "w") for n in range(90)], SCHEMA
    )
    mixed = mix_sources(docs, MixConfig(weights={"a": 2, None: 1}, share=0.5))

    assert dict(mixed.groupBy("source").count().collect()) == {"a": 30, None: 15}


def test_empty_table(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA), RECIPE).report().count() == 0
