"""Synthetic test documents and brute-force reference helpers."""

import random
import re
from collections import Counter
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a\x00b \xa0 ü𝄞 x",
    "x" * 70_000,
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words, num_edits):
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), 3
        )
    return edited


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def collect_sorted_by_id(df, *columns):
    """Collect the given columns, sorted by the DataFrame's first column."""
    sorted_rows = sorted(
        df.select(df.columns[0], *columns).collect(), key=lambda row: row[0]
    )
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in sorted_rows]


def brute_force_components(items, is_linked):
    """Return each item's degree and the lowest index in its connected component."""
    degrees, roots = Counter(), list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if is_linked(items[a], items[b]):
            degrees.update((a, b))
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [(degrees[index], root) for index, root in enumerate(roots)]


def has_python_operator(plan):
    return re.search("Python|Pandas|Arrow", plan) is not None
