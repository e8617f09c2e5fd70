"""Test byte-level deduplication against a brute-force search of all windows. All texts are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulseward.llm import queries
from pulseward.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    sort_suffixes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    load_sample_rows,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.support import apply_settings, data_dir

side_by_side = pytest.mark.side_by_side


def brute_force_dedup(rows, length, keep_first):
    """Yield each row's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    occurrences_by_window = defaultdict(set)
    removed = defaultdict(set)
    for doc_id, data in texts:
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            occurrences_by_window[data[start : start + length]].add((doc_id, start))
    for occurrences in occurrences_by_window.values():
        for doc_id, start in (
            sorted(occurrences)[keep_first:] if len(occurrences) > 1 else ()
        ):
            removed[doc_id].update(range(start, start + length))
    for doc_id, data in texts:
        runs = (
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed[doc_id].__contains__
            )
            if is_removed
        )
        kept_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed[doc_id]
        )
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_brute_force(result_rows, input_rows, length, keep_first):
    assert all(
        row["n_removed"] == row["n_bytes"] - len(row["kept_bytes"])
        for row in result_rows
    )
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            [(s["start"], s["end"]) for s in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_dedup(input_rows, length, keep_first)
    )


def generate_overlapping_texts(seed):
    """Generate (doc_id, text) rows from random slices of a few passages, including duplicates and periodic runs."""
    rng = random.Random(seed)
    passages = [prose(rng, 120) for _ in range(4)] + ["é" * 300, "ab" * 200, "x" * 500]

    def generate_fragment():
        passage = rng.choice(passages)
        return passage[rng.randrange(60) : rng.randrange(len(passage))] + prose(
            rng, rng.randrange(30)
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(5))) for _ in range(40)
    ]
    return list(zip(rng.sample(range(-50, 50), 45), texts + texts[:5]))


@given(st.text("ab\0", max_size=60), st.integers(1, 11))
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    windows = [text[start : start + depth] for start in starts]
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, depth
    )
    assert [windows[start] for start in suffix_array] == sorted(windows)
    for start, factor, source in zip(
        suffix_array, *longest_previous_factors(suffix_array, lcp, 1)
    ):
        assert factor == max(
            (len(commonprefix([windows[start], other])) for other in windows[:start]),
            default=0,
        )
        assert (
            not factor
            or suffix_array[source] < start
            and windows[suffix_array[source]][:factor] == windows[start][:factor]
        )


@side_by_side
@pytest.mark.parametrize(
    ("length", "keep_first"),
    [(200, True), (200, False), (37, True), (7, False), (1, True)],
)
def test_finds_all_repeated_substrings(spark, length, keep_first):
    rows = generate_overlapping_texts(length)
    result = remove_repeated_bytes(
        documents(spark, rows), length, keep_first=keep_first
    )
    assert_matches_brute_force(result.toArrow().to_pylist(), rows, length, keep_first)


@side_by_side
@pytest.mark.parametrize("keep_first", [True, False])
def test_result_is_unaffected_by_skewed_anchors_and_small_shards(spark, keep_first):
    apply_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = generate_overlapping_texts(1)
    result = remove_repeated_bytes(
        documents(spark, rows), keep_first=keep_first, max_pieces=2
    )
    assert_matches_brute_force(result.toArrow().to_pylist(), rows, 200, keep_first)


@side_by_side
def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    rng = random.Random(2)
    at_threshold, below_threshold, split_text = (
        prose(rng, 80)[:size] for size in (200, 199, 300)
    )
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
    ]
    rows += [(5, split_text[:150]), (6, split_text[150:]), (7, split_text)]
    actual = {
        row.doc_id: row.text
        for row in remove_repeated_bytes(documents(spark, rows)).collect()
    }
    assert actual == dict(rows) | {2: "[]"}


@side_by_side
def test_handles_edge_case_rows_and_column_collisions(spark):
    rng = random.Random(3)
    short_text = prose(rng, 20)
    long_text = prose(rng, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS),
        (50, None),
        (51, short_text),
        (51, short_text),
        (None, short_text),
        (None, None),
    ]
    rows += [
        (60, long_text + long_text[65_000:66_000]),
        (61, long_text[130_000:132_000]),
    ]
    result = remove_repeated_bytes(
        with_clashing_columns(documents(spark, rows)), 20, keep_first=False
    )
    assert_matches_brute_force(collect_and_check_passthrough(result), rows, 20, False)


@side_by_side
def test_duplicate_ids_keep_one_occurrence_and_partial_characters_are_replaced(spark):
    result = remove_repeated_bytes(
        documents(spark, [(1, "abcdé"), (1, "abcdè")]), 4
    ).collect()
    assert sorted(row.n_removed for row in result) == [0, 5] and "�" in [
        row.text for row in result
    ]


@side_by_side
def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


@side_by_side
def test_query_matches_brute_force_on_sample_documents(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_sample_rows("documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(rows, 200, False)
    ]
    assert sorted(
        map(
            tuple,
            queries.deduplicate_byte_substrings(spark, data_dir("sf0.001")).collect(),
        )
    ) == sorted(expected)
    assert any(row[2] for row in expected)
