"""The insults and their obfuscated variants in this module are synthetic test data."""

import random
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg

from ledgerwatch.llm import toxicity
from ledgerwatch.llm.cues import FeatureCounter
from ledgerwatch.llm.deobfuscation import (
    Deobfuscator,
    ObfuscationDetector,
    count_ngrams,
    count_ngrams_local,
    build_lattice,
)
from ledgerwatch.llm.settings import read_table
from ledgerwatch.llm.toxicity import score_toxicity, train_toxicity
from tests.conftest import dataset_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "I.D.I.O.T": "idiot",
    "s t u p i d": "stupid",
    "stuuuupiiiid": "stupid",
    "$tup!d": "stupid",
    "m 0 r 0 n": "moron",
    "worthle$$": "worthless",
    "wooorth1essssss": "worthless",
    "lo\N{ZWSP}ser": "loser",
    "p4th3t1c!!": "pathetic!!",
    "c|own": "clown",
    "st*pid": "stupid",
    "m*o*r*o*n": "moron",
    "ssttuuppiidd": "stupid",
    "ｓｔｕｐｉｄ": "stupid",
    "m\N{CYRILLIC SMALL LETTER O}r\N{GREEK SMALL LETTER OMICRON}n": "moron",
}
HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"


@pytest.fixture(scope="module")
def sample(spark):
    """Load the largest dataset; the others have too few toxic holdout rows to measure recall."""
    data_dir = dataset_path("sf0.1")
    return [read_table(spark, data_dir, name) for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def model(sample):
    docs, labels = sample
    return train_toxicity(docs, labels.filter(f"NOT {HOLDOUT_FILTER}"))


def test_holdout_recall_and_false_positive_rate_meet_thresholds(sample, model):
    docs, labels = sample
    scored = score_toxicity(docs, model).join(labels.filter(HOLDOUT_FILTER), "doc_id")
    positive_rates = dict(scored.groupBy("toxic").agg(avg("predicted")).collect())

    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.02


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    deobfuscator = Deobfuscator(model.costs)
    plain = "the tree, in 2024, cost $15. see a ball! *so* мороз, καλό"

    assert {
        text: deobfuscator.restore(text) for text in OBFUSCATED_WORDS
    } == OBFUSCATED_WORDS
    assert deobfuscator.restore(plain) == plain


@pytest.mark.parametrize(
    "rule", ["_" * 48, "|---" * 8000, "+-" * 16_000, "! " * 16_000], ids=len
)
def test_long_separator_runs_do_not_stall_deobfuscation(model, rule):
    deobfuscator = Deobfuscator(model.costs)
    start = time.process_time()

    assert deobfuscator.restore(f"{rule}name 1d10t").endswith("name idiot")
    assert time.process_time() - start < 1


def test_detector_spans_match_full_regex_scan():
    detector = ObfuscationDetector()
    rng = random.Random(5)
    fragments = [*"ab   ._*-!|+@$1,\né𝄞𐐨٣о\N{ZWSP}", "aa", "bb", "word", " a ", "a.b"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    for text in [*texts, *OBFUSCATED_WORDS, *filter(None, EDGE_CASE_TEXTS)]:
        assert list(detector.spans(text)) == [
            m.span() for m in detector.pattern.finditer(text)
        ]


def test_features_are_words_and_prefixes_with_word_counts_capped_at_two():
    def to_entries(features):
        return set(
            zip(
                features.owners,
                features.names.take(features.numbers).to_pylist(),
                features.counts,
            )
        )

    texts = ["", " loser, loser_loser 1losers né!", "?", "né"]
    counts = {"loser ": 2, "losers ": 1, "né ": 1, "lose": 3, "loser": 3, "losers": 1}
    all_features = FeatureCounter()(texts)
    vocab_features = FeatureCounter(["né ", "idiot", "lose"])(texts)

    assert to_entries(all_features) == {(1, *item) for item in counts.items()} | {
        (3, "né ", 1)
    }
    assert to_entries(vocab_features) == {(1, "lose", 3), (1, "né ", 1), (3, "né ", 1)}
    assert [indices.tolist() for indices, _, _ in vocab_features.by_text()] == [
        [],
        [0, 2],
        [],
        [0],
    ]
    assert np.expm1(vocab_features.lengths) == pytest.approx([0, 3, 0, 1])
    assert (
        to_entries(FeatureCounter([])(texts))
        == to_entries(FeatureCounter()([""]))
        == set()
    )


def test_viterbi_finds_minimum_cost_path(model):
    deobfuscator = Deobfuscator(model.costs)
    rng = random.Random(8)
    for _ in range(200):
        chunk = "t" + "".join(rng.choices("ee1!0$.ho", k=6))
        costs = {}
        for path in product(*build_lattice(chunk)):
            candidate = "".join(text for text, _ in path)
            cost = (
                sum(cost for _, cost in path) + deobfuscator.read(0, candidate + " ")[1]
            )
            costs[candidate] = min(cost, costs.get(candidate, cost))

        assert costs[deobfuscator.best_reading(chunk)] == pytest.approx(
            min(costs.values())
        )


def test_obfuscated_and_plain_insults_score_equally_in_long_documents(spark, model):
    filler = "the on and of " * 20_000
    texts = [
        filler + "stupid idiot moron",
        filler + "$tup!d, 1d10t, m o r o n",
        *EDGE_CASE_TEXTS,
    ]
    scored = score_toxicity(
        documents(spark, texts).selectExpr("*", "'x' AS score"), model
    )
    plain, obfuscated, *edge_cases = collect_sorted_by_id(scored, "score", "predicted")

    assert plain == obfuscated and plain[1] == 1
    assert all(0 <= score < 0.5 and predicted == 0 for score, predicted in edge_cases)


def test_feature_selection_keeps_all_significant_features(spark):
    words = " ".join(map("".join, product("bcdfghjklmnpqrst", repeat=4)))
    texts = [f"{words} {n}" if n < 3 else f"plain {n}" for n in range(40)]
    labels = spark.range(40).selectExpr("id AS doc_id", "int(id < 3) AS toxic")
    examples = (
        documents(spark, texts)
        .join(labels, "doc_id")
        .selectExpr("text", "toxic = 1 toxic")
    )

    assert len(toxicity._select_features(examples)) == 2 * 16**4


def test_conflicting_labels_resolve_to_toxic_and_max_examples_is_enforced(spark):
    docs = documents(spark, ["same", "same", *(f"text {n}" for n in range(6))])
    labels = spark.range(16).selectExpr("id % 8 AS doc_id", "int(id = 9) AS toxic")

    def train_and_score(**train_kwargs):
        scored = score_toxicity(
            docs.union(docs), train_toxicity(docs, labels, **train_kwargs)
        )
        assert scored.filter("doc_id < 0").collect() == []
        return collect_sorted_by_id(scored.filter("doc_id = 0"), "score")

    assert train_and_score() == [pytest.approx(1 / 7, abs=0.01)] * 2
    assert train_and_score(max_examples=0) == [pytest.approx(0.25)] * 2


def test_distributed_ngram_counts_match_local_counts(spark):
    texts = [*EDGE_CASE_TEXTS, "Élan vital", "élan"] * 3

    assert np.array_equal(
        count_ngrams(documents(spark, texts)), count_ngrams_local(filter(None, texts))
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "some text"]], ids=["no rows", "no usable labels"]
)
def test_training_without_examples_returns_neutral_model(spark, texts):
    labels = spark.createDataFrame(
        [(None, 1), (1, None), (7, 1)], "doc_id bigint, toxic int"
    )
    untrained = train_toxicity(documents(spark, texts), labels)

    scored = score_toxicity(documents(spark, ["any 7ext"]), untrained)
    assert collect_sorted_by_id(scored, "score") == [pytest.approx(0.25)]
