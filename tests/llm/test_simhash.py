"""Test SimHash fingerprints, similarity edges and connected components against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from pulseward.llm import queries, simhash
from pulseward.llm.components import find_connected_components, build_spanning_forest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    load_sample_rows,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.support import data_dir

pytestmark = pytest.mark.side_by_side


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def test_query_matches_reference_on_sample_documents(spark):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in load_sample_rows("documents")
    }
    roots = smallest_reachable(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
        ),
    )
    actual = queries.find_near_duplicates(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert len(set(roots.values())) < len(roots)


@pytest.mark.parametrize(("distance", "tile_rows"), [(0, 8), (2, 512), (2, 2), (3, 16)])
def test_tile_pruning_preserves_connected_components(spark, distance, tile_rows):
    rng, values = random.Random(distance), set()
    for center, size in [
        (0, 30),
        (2**64 - 1, 30),
        (rng.getrandbits(64), 300),
        *((rng.getrandbits(64), 4) for _ in range(100)),
    ]:
        values |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
            for _ in range(size)
        }
    fingerprints = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges = simhash.close_links(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        distance,
        tile_rows,
    ).collect()
    assert smallest_reachable(fingerprints, edges) == smallest_reachable(
        fingerprints, expected_edges
    )


def test_connected_components_handle_chains_hubs_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (7000, 7001),
        (7001, 7000),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    expected = {node: root for node, root in expected.items() if node != root}
    assert (
        dict(
            zip(
                *(
                    column.tolist()
                    for column in build_spanning_forest(*np.array(edges).T)
                )
            )
        )
        == expected
    )
    assert (
        dict(
            find_connected_components(
                spark.createDataFrame(pa.table(list(np.array(edges).T), ["a", "b"]))
            ).collect()
        )
        == expected
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        prose(random.Random(0), 20_000),
        "z" * 200_000,
    ]
    actual = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", simhash.fingerprint("text"))
        .collect()
    )
    assert [value % 2**64 for _, value in sorted(actual)] == list(
        map(plain_fingerprint, texts)
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rng = random.Random(3)
    long_text = prose(rng, 20_000)
    short_text = prose(rng, 50)
    null_id_text = prose(rng, 50)
    same_id_text = prose(rng, 50)
    near_duplicate = f"{long_text} {prose(rng, 10)}"
    assert (
        plain_fingerprint(long_text) ^ plain_fingerprint(near_duplicate)
    ).bit_count() <= 2
    expected = [
        (1, near_duplicate),
        (3, short_text),
        (3, same_id_text),
        (5, None),
        (None, null_id_text),
    ]
    duplicates = [
        (2, long_text),
        (None, long_text),
        (3, short_text),
        (4, short_text.upper()),
        (6, ""),
        (7, " \n"),
        (None, null_id_text),
    ]
    result = simhash.drop_near_duplicates(
        with_clashing_columns(documents(spark, expected + duplicates))
    )
    assert sort_rows(
        tuple(row.values()) for row in collect_and_check_passthrough(result)
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
