import numpy as np
import pytest

from ledgerwatch.llm.regression import Prior, fit_logistic, sigmoid

FEATURES = 20
SCHEMA = "label boolean, numbers array<int>, values array<double>"

# The first weight is the bias.
IS_CUE = np.arange(FEATURES) > 0
PRIOR = Prior(np.where(IS_CUE, 0, -np.inf), 0.5 * IS_CUE, 0.1 * IS_CUE)


@pytest.fixture(scope="module")
def problem():
    """Training data with two identical features, a negatively correlated one and duplicate rows."""
    rng = np.random.default_rng(3)
    features = (rng.random((400, FEATURES)) < 0.1) * rng.uniform(1, 2, (400, FEATURES))
    features[:, 0], features[:, 2], features[:130, 1:] = 1, features[:, 1], 0
    true_weights = np.append([-3, 2, 2, -4, 3, 1], np.zeros(FEATURES - 6))
    return features, rng.random(400) < sigmoid(features @ true_weights)


def make_examples_df(spark, features, labels):
    rows = zip(labels.tolist(), features)
    sparse_rows = [
        (label, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for label, row in rows
    ]
    return spark.createDataFrame(sparse_rows, SCHEMA)


def loss(features, labels, weights):
    log_odds = features @ weights
    penalty = weights @ (PRIOR.cost + PRIOR.ridge * weights / 2)
    return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty


def reference_gradient_descent(features, labels):
    weights = np.zeros(FEATURES)
    for _ in range(20_000):
        gradient = features.T @ (sigmoid(features @ weights) - labels)
        gradient += PRIOR.cost + PRIOR.ridge * weights
        weights = np.maximum(weights - gradient / 200, PRIOR.lowest)
    return weights


@pytest.mark.parametrize("coupled", [256, 6])
def test_loss_matches_reference_gradient_descent(spark, problem, coupled):
    df = make_examples_df(spark, *problem)
    initial_weights = np.zeros(FEATURES)

    weights = fit_logistic(
        df, PRIOR, initial_weights, coupled_count=coupled, block_entries=2000
    )

    assert loss(*problem, weights) == pytest.approx(
        loss(*problem, reference_gradient_descent(*problem)), 2e-3
    )
    assert weights[3] == 0 and (weights[1:] >= 0).all()


def test_fit_is_independent_of_row_order_and_partitioning(spark, problem):
    df = make_examples_df(spark, *problem)
    initial_weights = np.zeros(FEATURES)
    reversed_df = make_examples_df(
        spark, *(array[::-1] for array in problem)
    ).repartition(3)

    assert np.array_equal(
        fit_logistic(df, PRIOR, initial_weights),
        fit_logistic(reversed_df, PRIOR, initial_weights),
    )


def test_empty_input_returns_initial_weights(spark):
    initial_weights = np.where(IS_CUE, 0, -1.0)

    assert np.array_equal(
        fit_logistic(spark.createDataFrame([], SCHEMA), PRIOR, initial_weights),
        initial_weights,
    )
