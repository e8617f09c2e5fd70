"""Test substring deduplication against a brute-force index of all word windows."""

import random
from collections import defaultdict

import pytest

from pulseward.llm import queries
from pulseward.llm.substring_dedup import remove_repeated_passages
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
from tests.support import data_dir

pytestmark = pytest.mark.side_by_side


def find_window_owners(rows, length):
    doc_ids_by_window = defaultdict(set)
    for doc_id, words in rows:
        for start in range(len(words) - length + 1) if doc_id is not None else ():
            doc_ids_by_window[tuple(words[start : start + length])].add(doc_id)
    return doc_ids_by_window


def brute_force_dedup(rows, window):
    """Yield each row's ID, word count, removed word count and remaining words."""
    rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    doc_ids_by_window = find_window_owners(rows, window)
    for doc_id, words in rows:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if min(doc_ids_by_window[tuple(words[start : start + window])]) < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def summary(rows):
    return sort_rows(
        (row["doc_id"], row["n_words"], row["n_removed"], row["text"].encode().split())
        for row in rows
    )


def test_query_matches_brute_force_on_sample_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    expected = [
        (*fields, sha256(b" ".join(words).decode()))
        for *fields, words in brute_force_dedup(rows, 13)
    ]
    actual = queries.deduplicate_passages(spark, data_dir("sf0.001")).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert any(row.n_removed for row in actual)


@pytest.mark.parametrize(("window", "first_length"), [(1, 4), (5, 2), (7, 4)])
def test_removes_dense_repeats_across_blocks(spark, window, first_length):
    rng = random.Random(window)
    rows = [
        (doc_id, prose(rng, rng.randrange(40), vocabulary=3))
        for doc_id in rng.sample(range(-50, 50), 60)
    ]
    result = remove_repeated_passages(
        documents(spark, rows),
        window,
        first_length=first_length,
        max_length=window,
        block_bytes=150,
    )
    assert summary(result.toArrow().to_pylist()) == sort_rows(
        brute_force_dedup(rows, window)
    )


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    rng = random.Random(1)
    passage = prose(rng, 13)
    long_text = prose(rng, 60_000)
    rows = [
        (None, passage),
        (None, None),
        (1, None),
        (2, f"{passage} and again {passage}"),
        (2, passage),
        (3, f"{long_text} {passage}"),
        *[(4, f"x {passage}")] * 2,
        (5, passage.rsplit(" ", 1)[0]),
        (6, "y" * 300_000),
        *enumerate(EDGE_CASE_TEXTS * 2, 10),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), max_length=13
    )
    assert summary(collect_and_check_passthrough(result)) == sort_rows(
        brute_force_dedup(rows, 13)
    )


def test_preserves_whitespace_and_stops_doubling_when_no_candidates_remain(spark):
    rows = [(1, "a b c d e"), (2, "Title\n a  b\tc d\nend a b"), (3, "d e"), (4, "e d")]
    result = (
        remove_repeated_passages(documents(spark, rows), window=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, list(map(tuple, row.removed_words)), row.longest_repeat)
        for row in result
    ] == [
        ("a b c d e", [], 4),
        ("Title\n \nend ", [(1, 5), (6, 8)], 4),
        ("", [(0, 2)], 2),
        ("e d", [], 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_longest_repeat_ignores_intra_document_repeats_across_blocks(spark):
    words = [f"w{i}" for i in range(26)]
    repetitive_text = " ".join(" ".join([*words, f"gap{i}"]) for i in range(6))
    docs = documents(
        spark,
        [(1, repetitive_text), (2, " ".join(words[:20])), (3, " ".join(words[6:]))],
    )
    assert {
        row.longest_repeat
        for row in remove_repeated_passages(docs, block_bytes=50).collect()
    } == {13}
