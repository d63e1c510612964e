"""Train and apply a toxicity classifier on deobfuscated text."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, xxhash64

from ledgerwatch.llm.cues import FeatureCounter
from ledgerwatch.llm.deobfuscation import (
    Deobfuscator,
    count_ngrams,
    compute_ngram_costs,
    count_ngrams_local,
)
from ledgerwatch.llm.frames import to_isolated_session
from ledgerwatch.llm.regression import Prior, fit_logistic, sigmoid
from ledgerwatch.llm.tasks import (
    make_batch_udf,
    slice_by_bytes,
    release_memory,
    make_scalar_udf,
)
from ledgerwatch.llm.words import null_to_empty
from ledgerwatch.sources.scratch import snapshot

# Offensive words are the most likely to be obfuscated, so they get this weight in the language model.
_FEATURE_SHARE = 0.2

_CUE_COST, _LENGTH_RIDGE = 0.5, 10

_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """A character language model for deobfuscation, and a logistic regression on its output.

    Attributes:
        weights: Log-odds coefficient of each feature. A feature (or *cue*) is either a whole word,
            stored with a trailing space, or a word prefix.
        length_weight: Coefficient of the log of the distinct word count. It is never positive,
            because it corrects for the features that long texts contain by chance.
    """

    costs: np.ndarray
    weights: Mapping[str, float]
    length_weight: float
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 50_000
) -> ToxicityModel:
    """Train the language model on all texts and the classifier on the labelled ones.

    Only the text and label are used for training. Labels with a null `toxic` or `doc_id` are
    dropped, examples are deduplicated by text, and a text with conflicting labels is treated as
    toxic. With no training examples, every text scores 0.25.

    Args:
        docs: `doc_id` and `text`.
        labels: `doc_id` and `toxic`, 0 or 1.
        max_examples: Maximum number of documents to fit the classifier on, sampled by hash. Every
            feature that is significant in the sample is a candidate.
    """
    texts = to_isolated_session(
        docs.select("doc_id", null_to_empty("text").alias("text"))
    )
    ngram_counts = count_ngrams(texts)
    examples = snapshot(
        _prepare_training_examples(
            texts, labels, compute_ngram_costs(ngram_counts), max_examples
        )
    )
    candidates = _select_features(examples)
    weights, length_weight, bias = _fit_weights(
        _build_design_matrix(examples, candidates), len(candidates)
    )

    feature_weights = {
        feature: weight
        for feature, weight in zip(candidates, weights.tolist())
        if weight > 0
    }
    words = [feature for feature in candidates if feature[-1] == " "]
    toxic_word_indices = np.unique(FeatureCounter(list(feature_weights))(words).owners)
    toxic_ngram_counts = count_ngrams_local(
        [" ".join(words[i] for i in toxic_word_indices)]
    )
    ngram_counts += toxic_ngram_counts * (
        _FEATURE_SHARE * ngram_counts.sum() / max(toxic_ngram_counts.sum(), 1)
    )
    return ToxicityModel(
        compute_ngram_costs(ngram_counts), feature_weights, length_weight, bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Deobfuscate and score each `text` in full.

    Rows are scored independently, including duplicates, and empty input gives an empty result.
    A null text is treated as empty and has no features. The added columns overwrite any input
    columns of the same name.

    Returns:
        The input rows with `score` (0 to 1), `predicted` (1 if the score is at least 0.5) and
        `cues`, the words and prefixes that raised the score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.costs, dict(model.weights))
    )
    length_weight = model.length_weight
    bias = model.bias

    def make_scorer():
        costs, weights = broadcast_model.value
        feature_names = sorted(weights)
        deobfuscator = Deobfuscator(costs)
        count_features = FeatureCounter(feature_names)
        coefficients = np.array([weights[name] for name in feature_names])

        def score_features(
            indices: np.ndarray, values: np.ndarray, length: float
        ) -> tuple[float, list]:
            log_odds = (
                bias
                + length_weight * length
                + math.fsum(coefficients[indices] * values)
            )
            return sigmoid(log_odds), [
                feature_names[i].strip() for i in indices.tolist()
            ]

        def score_batch(texts: list[str]) -> list[tuple[float, list]]:
            features = count_features([deobfuscator.restore(text) for text in texts])
            return [
                score_features(*text_features) for text_features in features.by_text()
            ]

        return score_batch

    score_udf = make_batch_udf(
        make_scorer, "score double, cues array<string>", _BATCH_BYTES
    )
    result = score_udf(null_to_empty("text"))
    predicted = (result["score"] >= 0.5).cast("int")
    return docs.withColumns(
        {"score": result.score, "predicted": predicted, "cues": result.cues}
    )


def deobfuscate_text(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """Lowercase `text` and restore its obfuscated words. Nulls become empty strings."""
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(costs)
    deobfuscate_udf = make_scalar_udf(
        lambda: Deobfuscator(broadcast_costs.value).restore, "string"
    )
    return docs.withColumn("text", deobfuscate_udf(null_to_empty("text")))


def _prepare_training_examples(
    texts: DataFrame, labels: DataFrame, costs: np.ndarray, max_examples: int
) -> DataFrame:
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(expr("max(int(toxic)) > 0 AS toxic"))
    # The limit bounds the size of the broadcast.
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return deobfuscate_text(examples, costs)


def _select_features(examples: DataFrame) -> list[str]:
    """Return the features significantly overrepresented in toxic examples, by descending z-score."""
    base_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    partial_counts = examples.mapInArrow(
        _count_features_by_label, "cue string, hits bigint, n bigint"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("hits").alias("hits"), F.sum("n").alias("n")
    )
    test_statistic = expr(f"(hits - n * {base_rate}D) / sqrt(n)")
    is_significant = test_statistic > 3 * math.sqrt(base_rate * (1 - base_rate))
    is_predictive = expr(f"hits >= 2 AND hits / n > {base_rate + (1 - base_rate) / 5}")
    selected = counts.filter(is_significant & is_predictive)
    return [row.cue for row in selected.orderBy(test_statistic.desc(), "cue").collect()]


def _count_features_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the toxic examples (`hits`) and all examples (`n`) per feature."""
    count_features = FeatureCounter()
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        features = count_features(rows["text"].to_pylist())
        is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)[features.owners]
        toxic_counts = np.bincount(
            features.numbers[is_toxic], minlength=len(features.names)
        )
        yield pa.record_batch(
            {
                "cue": features.names,
                "hits": toxic_counts,
                "n": np.bincount(features.numbers),
            }
        )
    release_memory()


def _build_design_matrix(examples: DataFrame, candidates: list[str]) -> DataFrame:
    """Materialise each example's label, length and sparse vector of candidate features."""

    def make_featurizer():
        count_features = FeatureCounter(candidates)
        return lambda texts: [
            (indices, values.astype(np.float32), length)
            for indices, values, length in count_features(texts).by_text()
        ]

    schema = "cues array<int>, values array<float>, length double"
    features = make_batch_udf(make_featurizer, schema, _BATCH_BYTES)("text")
    return snapshot(
        examples.select("toxic", features.alias("row")).select("toxic", "row.*")
    )


def _fit_weights(
    design_matrix: DataFrame, feature_count: int
) -> tuple[np.ndarray, float, float]:
    """Fit and return the sparse, non-negative feature weights, the length weight and the bias."""
    mean_length_expr = "double(coalesce(avg(CAST(length AS decimal(20,12))), 0))"
    example_count, toxic_count, mean_length = design_matrix.selectExpr(
        "count(*)", "count_if(toxic)", mean_length_expr
    ).first()
    # Vector layout: the intercept, mean length minus text length, then the word and prefix features.
    examples = design_matrix.selectExpr(
        "toxic AS label",
        "array(0, 1) || transform(cues, number -> number + 2) AS numbers",
        f"array(1D, {mean_length}D - length) || `values` AS `values`",
    )
    indices = np.arange(feature_count + 2)
    lower_bounds = np.where(indices == 0, -np.inf, 0)
    prior = Prior(
        lower_bounds, _CUE_COST * (indices > 1), _LENGTH_RIDGE * (indices == 1)
    )
    initial_weights = np.where(
        indices == 0, math.log((toxic_count + 1) / (example_count - toxic_count + 3)), 0
    )
    weights = fit_logistic(examples, prior, initial_weights)
    return weights[2:], float(-weights[1]), float(weights[0] + weights[1] * mean_length)
