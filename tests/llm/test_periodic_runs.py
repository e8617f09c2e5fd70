"""Test periodic run detection against a brute-force scan of every period. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulseward.llm import queries
from pulseward.llm.periodic_runs import collapse_runs, find_maximal_repetitions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    load_sample_rows,
    sort_rows,
    prose,
    sha256,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_runs(words, min_words):
    """Return ``(start, length, period)`` for every run, sorted by start and then period."""
    word_ids = {word: index for index, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        match_mask = np.concatenate(
            [[False], symbols[:-period] == symbols[period:], [False]]
        )
        spans = np.flatnonzero(match_mask[1:] != match_mask[:-1]).reshape(-1, 2)
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(period, min_words - period)
        ].tolist():
            period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def expected_report(doc_id, words):
    runs = brute_force_runs(words, 12)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        sha256(serialized_runs),
        sha256(" ".join(remove_repeated_words(words, runs))),
    )


def assert_all_runs_are_found(text):
    starts, ends, periods = find_maximal_repetitions(
        np.array([0, *map(ord, text), 1])
    ).tolist()
    actual = [
        (start - 1, end - start, period)
        for start, end, period in zip(starts, ends, periods)
    ]
    assert sorted(actual) == sorted(brute_force_runs(text, 2)), text


def nested(rng, depth):
    """Generate a string of nested repetitions, each truncated to a random length."""
    if not depth:
        return "".join(rng.choices("abc", k=rng.randint(1, 4)))
    unit = "".join(nested(rng, rng.randrange(depth)) for _ in range(rng.randint(1, 2)))
    return (unit * 60)[: rng.randint(1, min(60 * len(unit), 150 * depth))]


@given(st.text("ab", max_size=120))
def test_finds_runs_in_arbitrary_binary_strings(text):
    assert_all_runs_are_found(text)


@pytest.mark.parametrize("seed", range(4))
def test_finds_runs_in_nested_repetitions(seed):
    rng = random.Random(seed)
    for _ in range(60):
        assert_all_runs_are_found(nested(rng, 4) + nested(rng, 3))


def test_finds_runs_in_pathological_strings():
    fibonacci = "a"
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    for _ in range(14):
        fibonacci = fibonacci.translate({ord("a"): "ab", ord("b"): "a"})
    shifted = [
        "ab" * 150 + "a" + "ab" * 110,
        "abc" * 90 + "ab" + "abc" * 120,
        "aab" * 70 + "a" + "aab" * 70,
    ]
    for text in (
        fibonacci,
        thue_morse,
        *shifted,
        "a" * 500,
        ("a" * 90 + "b") * 3,
        ("ab" * 40 + "a") * 4,
    ):
        assert_all_runs_are_found(text)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rng = random.Random(0)
    phrase = prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "ha " * 11,
        "ha\n" * 12,
        f"Intro: {phrase}\t{phrase} {phrase[:50]} end",
        phrase,
        phrase,
    ]
    texts += [" ".join(nested(rng, 4)) for _ in range(10)]
    rows = [*enumerate(texts), (None, "a b " * 6), (None, "a b " * 6), (7, "A a " * 5)]
    results = collect_and_check_passthrough(
        collapse_runs(with_clashing_columns(documents(spark, rows)))
    )
    expected = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        remaining_words = remove_repeated_words(
            words, runs := brute_force_runs(words, 12)
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(remaining_words),
                runs,
                remaining_words,
            )
        )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_dropped"],
            [tuple(run.values()) for run in row["runs"]],
            remaining_words,
        )
        for row, remaining_words in ((row, split_words(row["text"])) for row in results)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert collapse_runs(documents(spark, [])).count() == 0


def test_handles_very_long_texts_with_many_runs(spark):
    unit = " ".join(map(str, range(70_000)))
    rows = [
        (1, f"{unit}\n{unit} {unit} end"),
        (2, "a b " * 50_000 + "a " + "a b " * 50_000),
    ]
    repeated_doc, shifted_doc = (
        collapse_runs(documents(spark, rows)).orderBy("doc_id").toArrow().to_pylist()
    )
    assert repeated_doc["runs"] == [{"start": 0, "length": 210_000, "period": 70_000}]
    assert (
        repeated_doc["text"].startswith(unit)
        and repeated_doc["text"][len(unit) :] == "\n end"
    )
    assert sorted(run["period"] for run in shifted_doc["runs"]) == [
        2,
        2,
        *range(7, 100_000, 2),
    ]


def test_report_matches_brute_force_on_sample_documents(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_sample_rows("documents")]
    rows += [(-1, None), (-2, "x y " * 8 + "and " + "u v w z " * 4)]
    expected = [expected_report(doc_id, split_words(text)) for doc_id, text in rows]
    assert sort_rows(
        map(tuple, queries.summarize_periodic_runs(documents(spark, rows)).collect())
    ) == sort_rows(expected)
