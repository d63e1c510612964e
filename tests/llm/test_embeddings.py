import math

import numpy as np
import pytest

from ledgerwatch.llm.embeddings import QuantisedVectors, cluster_embeddings
from tests.llm.corpus import collect_sorted_by_id, brute_force_components
from tests.support import to_multiset, recorded_writes, collect_multiset

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def is_near(a, b):
    (u, u_label), (v, v_label) = a, b
    both_valid = all(
        w and any(w) and None not in w and np.isfinite(w).all() for w in (u, v)
    )
    if not both_valid or u_label is None or u_label != v_label or len(u) != len(v):
        return False
    u, v = (np.array(w) / np.abs(w).max() for w in (u, v))
    return u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantised_cosines_are_within_error_bounds(width):
    vectors = np.random.default_rng(1).standard_cauchy((300, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = QuantisedVectors.of(unit_vectors)
    estimates, error_bounds = quantised.cosines(quantised)

    assert quantised.codes.dtype == np.int8
    assert (np.abs(estimates - unit_vectors @ unit_vectors.T) <= error_bounds).all()
    assert np.median(error_bounds) < 0.1


def test_clusters_match_brute_force_across_many_tiles(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(6, 16))
    items = [
        ((centroids[n % 6] + rng.normal(size=16) * 0.3).tolist(), n % 2)
        for n in range(200)
    ]
    for cosine in (1.0, 0.93 + 1e-9, 0.93 - 1e-9):
        sine = math.copysign(math.sqrt(1 - cosine**2), cosine - 0.93)
        items.append(([cosine, sine], 5))
    items += [items[0]] * 40 + [(items[0][0], None)] * 2
    items += [
        ([x * 1e300 for x in items[1][0]], 1),
        ([x * 1e-300 for x in items[1][0]], 1),
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    items += [(vector, 5) for vector in edge_cases * 2]

    df = spark.createDataFrame([(n, *item) for n, item in enumerate(items)], SCHEMA)
    actual = collect_sorted_by_id(
        cluster_embeddings(df, block_values=400), "n_links", "component_id", "kept"
    )

    expected = brute_force_components(items, is_near)
    assert actual == [
        (degree, root, root == n) for n, (degree, root) in enumerate(expected)
    ]


def test_tile_screening_uses_quantised_codes_without_full_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(200, 64)).tolist()
    df = spark.createDataFrame(
        [(n, vector, 1) for n, vector in enumerate(vectors)], SCHEMA
    )

    with recorded_writes() as plans:
        cluster_embeddings(df, block_values=4000)

    (screening_plan,) = [plan for plan in plans if "MapInArrow apply" in plan]
    assert "codes#" in screening_plan and "vector#" not in screening_plan


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, [1.0, 0.0], 1),
        (4, [1.0, 0.1], 1),
        (4, [1.0, 0.1], 1),
        (None, [0.0, 1.0], 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS id", "'x' AS n_links"
    )

    assert collect_multiset(cluster_embeddings(df)) == to_multiset(
        [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, False), (None, 0, None, True)]
    )


def test_empty_table(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
