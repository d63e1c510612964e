"""Tests for line-level quality rules. All pages, including the low-quality lines, are synthetic."""

import random
import re
from collections import Counter
from itertools import groupby

from ledgerwatch.llm.line_rules import (
    BOILERPLATE_PHRASES,
    NAVIGATION_PHRASES,
    apply_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
    words_of,
)

CLEAN_TEXT = (
    "The river rose overnight, and by morning the lower fields were under water.\n\n"
    "Nobody was hurt! Farmers moved their herds to the ridge, where they will stay until Friday"
)
BAD_LINES = {
    "Home | News | Sport | Contact": "navigation",
    "« Previous": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "WIN!!! $$$ NOW ###": "punctuation",
    "12 comments": "punctuation",
    "buy buy buy buy buy buy now.": "stutter",
}


def base_measures(text):
    words = words_of(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(5)
    separators = [" ", " ", "\n", "\r\n", "\n \n", " <é> "]
    word_lists = [
        random_words(rng, rng.randrange(150), rng.choice([2, 3, 50])) for _ in range(60)
    ]
    texts = [
        "".join(word + rng.choice(separators) for word in words) for words in word_lists
    ]
    texts += [*EDGE_CASE_TEXTS, "again " * 30_000, CLEAN_TEXT, CLEAN_TEXT]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]

    assert collect_sorted_by_id(
        apply_quality_rules(documents(spark, texts)), *columns
    ) == list(map(base_measures, texts))


def fault_of(line):
    words = line.split(" ")
    num_separators = len(re.findall("[|•·]| [>»›/] ", line))
    runs = [" ".join(run) for word, run in groupby(words) if word]
    rule_matches = {
        None: not words_of(line),
        "navigation": (2 <= num_separators and len(line) < 30 * num_separators)
        or (len(line) < 30 and line.strip(" \t\r<>«»[]").lower() in NAVIGATION_PHRASES),
        "boilerplate": len(line) <= 200
        and any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES),
        "punctuation": sum(c in "#*$%&|<>{}~^!?" for c in line)
        > max(2, 0.15 * len(line))
        or (len(line) < 20 and not set(line) & set(".!?:;…。！？")),
        "stutter": 2 * sum(len(run) for run in runs if run.count(" ") >= 3) > len(line),
    }
    return next(filter(rule_matches.get, rule_matches), None)


def test_quality_rules_match_reference(spark):
    rng = random.Random(6)
    fragments = [
        *CLEAN_TEXT.split() * 2,
        "|",
        ">",
        "Home",
        "$$$",
        "Terms of Use",
        "go go go go go",
        "",
    ]
    pages = [
        [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(8)]
        for _ in range(300)
    ]
    expected = []
    for lines in pages:
        bad_lines = list(filter(fault_of, lines))
        clean_lines = [line for line in lines if not fault_of(line)]
        within_threshold = len("".join(bad_lines)) / len("".join(lines)) <= 0.4
        is_kept = within_threshold and not base_measures("\n".join(lines))[-1]
        expected.append(
            ("\n".join(clean_lines), list(map(fault_of, bad_lines)), is_kept)
        )

    result_df = apply_quality_rules(documents(spark, list(map("\n".join, pages))))

    assert (
        collect_sorted_by_id(result_df, "cleaned_text", "line_faults", "kept")
        == expected
    )
    assert (
        len({violation for _, violations, _ in expected for violation in violations})
        == 4
    )


def test_removes_bad_lines_and_rejects_documents_above_bad_line_threshold(spark):
    texts = [f"{line}\n{CLEAN_TEXT}" for line in BAD_LINES] + [
        "\n".join([CLEAN_TEXT, *BAD_LINES]),
        None,
    ]
    docs_df = documents(spark, texts).selectExpr("*", "'mine' AS lines", "0 AS kept")
    result_df = apply_quality_rules(docs_df)

    violations = list(BAD_LINES.values())
    assert collect_sorted_by_id(
        result_df, "cleaned_text", "line_faults", "kept", "lines"
    ) == [
        *((CLEAN_TEXT, [violation], True, "mine") for violation in violations),
        (CLEAN_TEXT, violations, False, "mine"),
        ("", [], False, "mine"),
    ]
    assert apply_quality_rules(docs_df.filter("doc_id < 0")).collect() == []
