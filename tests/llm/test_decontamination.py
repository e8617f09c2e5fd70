"""Test benchmark overlap detection against a brute-force n-gram index."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulseward.llm import decontamination, queries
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


def split_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, window):
    """Yield each document's ID, word count, matched word count and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        spans = [
            (pos, pos + size)
            for size in ngram_sizes
            for pos in range(len(words) - size + 1)
            if words[pos : pos + size] in item_ids_by_ngram
        ]
        item_ids = {
            str(item_id)
            for start, end in spans
            for item_id in item_ids_by_ngram[words[start:end]] - {None}
        }
        yield doc_id, len(words), len(
            {pos for span in spans for pos in range(*span)}
        ), sorted(item_ids)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def summary(rows):
    return sort_rows(
        (row["doc_id"], row["n_words"], row["n_hit"], row["item_ids"]) for row in rows
    )


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert (
        decontamination.build_suffix_array(np.array(symbols), len(symbols)).tolist()
        == expected
    )


@pytest.mark.side_by_side
def test_overlap_query_matches_brute_force_on_sample_documents(spark):
    rows, items = (
        [tuple(row.values())[:2] for row in load_sample_rows(name, "sf0.01")]
        for name in ("documents", "benchmark")
    )
    expected = [
        (*counts, len(ids), sha256(",".join(ids)), counts[2] > 0)
        for *counts, ids in brute_force_contamination(rows, items, 10)
    ]
    assert sorted(
        row[:6]
        for row in queries.measure_benchmark_overlap(
            spark, data_dir("sf0.01")
        ).collect()
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 200, "block_bytes": 150}],
    ids=["whole", "in shards and blocks"],
)
def test_dense_overlaps_match_brute_force(spark, sizes):
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng, rng.randrange(30), vocabulary=3)) for doc_id in range(150)
    ]
    items = [
        (item_id, prose(rng, rng.randint(3, 14), vocabulary=3)) for item_id in range(12)
    ] + [(12, "w0 " * 9)]
    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows), benchmark(spark, items), 5, **sizes
    )
    assert summary(overlaps_df.toArrow().to_pylist()) == sort_rows(
        brute_force_contamination(rows, items, 5)
    )


@pytest.mark.side_by_side
def test_handles_nulls_long_texts_duplicates_and_clashing_columns(spark):
    rng = random.Random(1)
    question = prose(rng, 30)
    items = [
        (1, None),
        (2, "..."),
        (None, "One"),
        *[(3, question)] * 2,
        (10, question.upper()),
        *enumerate(EDGE_CASE_TEXTS[5:], 20),
    ]
    rows = [
        (None, question),
        (1, None),
        *[(2, f"{prose(rng, 80_000)}, {question}")] * 2,
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    expected = sort_rows(brute_force_contamination(rows, items, 10))
    assert (
        summary(
            collect_and_check_passthrough(
                decontamination.find_overlaps(docs_df, benchmark(spark, items))
            )
        )
        == expected
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns and clean_df.count() == sum(
        not row[2] for row in expected
    )


@pytest.mark.side_by_side
def test_reports_longest_matches_with_offsets(spark):
    docs_df = documents(
        spark,
        [
            (1, "x b c d y"),
            (2, "x y, A B C D!"),
            (3, "a b c d"),
            (4, "a b"),
            (5, "c d"),
        ],
    )
    overlaps_df = decontamination.find_overlaps(
        docs_df, benchmark(spark, [(7, "a b c d e")]), window=3
    )
    assert {
        row.doc_id: list(map(tuple, row.matches))
        for row in overlaps_df.where("contaminated").collect()
    } == {
        1: [(1, 3, "7", 1)],
        2: [(2, 4, "7", 0)],
        3: [(0, 4, "7", 0)],
    }
    assert list(
        map(tuple, decontamination.summarize_leaked_items(overlaps_df).collect())
    ) == [("7", 4, 2, 2, 0, 3)]


@pytest.mark.side_by_side
def test_repeated_shared_prefix_does_not_produce_cartesian_product(spark):
    prefix = prose(random.Random(2), 12)
    items_df = benchmark(spark, [(i, f"{prefix} question{i}") for i in range(2000)])
    docs_df = documents(
        spark, [(1, " ".join(f"{prefix} question{2 * i}" for i in range(2000)))]
    )
    result = decontamination.find_overlaps(docs_df, items_df).first()
    assert (
        len(result.matches),
        len(result.hits),
        result.n_hit,
        result.longest_match,
    ) == (2000, 2000, 25_000, 13)


@pytest.mark.side_by_side
def test_handles_empty_inputs(spark):
    assert (
        decontamination.find_overlaps(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, "a")]), benchmark(spark, [])
        ).count()
        == 1
    )
