"""Test incremental token counts against a full re-encoding of the edited text."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from pulseward.llm import bpe
from pulseward.llm.token_counts import (
    SegmentTree,
    apply_edits,
    count_tokens,
    with_edits,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    load_sample_rows,
    prose,
    with_clashing_columns,
)

pytestmark = pytest.mark.side_by_side
EDIT_LOG_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "edit_no": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)


def counters(name="byte_bpe_50k.json"):
    reference_tokenizer = Tokenizer.from_file(bpe.resolve_tokenizer_path(name))
    return bpe.BpeTokenizer(bpe.resolve_tokenizer_path(name)), lambda text: len(
        reference_tokenizer.encode(text, add_special_tokens=False)
    )


def create_edit_log_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(EDIT_LOG_SCHEMA.names, row)) for row in rows], EDIT_LOG_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("name", "leaf_words"),
    [("byte_bpe_50k.json", 1), ("byte_bpe_50k.json", 4), ("word_bpe_49k.json", 2)],
)
def test_random_edits_to_persisted_trees_match_full_recount(
    spark, tmp_path, name, leaf_words
):
    (tokenizer, reference_count), rng = counters(name), random.Random(leaf_words)
    fragments = [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "'s",
        "the",
        "ing",
        "e\u0301",
        "\u0301",
        "12",
        "😀",
        "<|endoftext|>",
        "<|endo",
        ".",
        " a b c d e f",
    ]
    texts = dict(
        enumerate(
            EDGE_CASE_TEXTS * 5
            + ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
        )
    )
    counts_df = count_tokens(
        documents(spark, list(texts.items())), tokenizer, leaf_words=leaf_words
    )
    for run_name in ("first", "second"):
        edits = []
        for doc_id in texts:
            for edit_no in range(rng.randrange(6)):
                start = rng.randint(0, len(texts[doc_id]))
                end = start + rng.choice([0, 0, 1, 3, 20, 500])
                replacement = "".join(
                    rng.choices(fragments, k=rng.choice([0, 1, 1, 9]))
                )
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
                edits.append((doc_id, edit_no, start, end, replacement))
        apply_edits(
            with_edits(counts_df, create_edit_log_df(spark, edits)),
            tokenizer,
            leaf_words=leaf_words,
        ).write.parquet(str(tmp_path / run_name))
        counts_df = spark.read.parquet(str(tmp_path / run_name))
        actual = {
            row.doc_id: (row.text, row.n_tokens)
            for row in counts_df.select("doc_id", "text", "n_tokens").collect()
        }
        assert actual == {
            doc_id: (text, reference_count(text)) for doc_id, text in texts.items()
        }


def test_counts_match_reference_on_sample_documents(spark):
    (tokenizer, reference_count), rows = counters(), [
        (row["doc_id"], row["text"]) for row in load_sample_rows("documents")
    ]
    actual = (
        count_tokens(documents(spark, rows), tokenizer)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert dict(actual) == {doc_id: reference_count(text) for doc_id, text in rows}


def test_edit_to_long_text_reencodes_only_the_affected_region(spark):
    (tokenizer, reference_count), text = counters(), prose(random.Random(0), 100_000)
    counts_df = count_tokens(documents(spark, [(1, text)]), tokenizer)
    row = apply_edits(
        with_edits(
            counts_df, create_edit_log_df(spark, [(1, 0, 300_000, 300_004, "changed")])
        ),
        tokenizer,
    ).first()
    assert row.n_tokens == reference_count(row.text) and 0 < row.n_reencoded < 400


def test_handles_malformed_edits_nulls_duplicates_and_column_collisions(spark):
    tokenizer, reference_count = counters()
    rows = [
        (None, "no id"),
        (1, None),
        (2, "two words"),
        (2, "two words"),
        (3, "all goes"),
        (4, "a b c"),
        (5, "lost tree"),
    ]
    edits = [
        (None, 0, 0, 1, "x"),
        (1, 0, 99, None, "new"),
        *[(2, 0, -5, 3, "three")] * 2,
        (3, 0, 0, 99, None),
    ]
    edits += [
        (4, 0, None, 3, "ignored"),
        (4, 1, 3, 1, "!"),
        (4, 1, 0, 1, "tie"),
        (5, None, 0, 0, "A "),
    ]
    counts_df = count_tokens(with_clashing_columns(documents(spark, rows)), tokenizer)
    counts_df = counts_df.withColumn(
        "token_tree", when(~col("doc_id").eqNullSafe(5), col("token_tree"))
    )
    result = collect_and_check_passthrough(
        apply_edits(with_edits(counts_df, create_edit_log_df(spark, edits)), tokenizer)
    )
    assert sorted(row["text"] for row in result) == [
        "",
        "A lost tree",
        "new",
        "no id",
        "three words",
        "three words",
        "tie! b c",
    ]
    assert all(row["n_tokens"] == reference_count(row["text"]) for row in result)
    assert (
        apply_edits(
            with_edits(
                count_tokens(documents(spark, []), tokenizer),
                create_edit_log_df(spark, edits),
            ),
            tokenizer,
        ).collect()
        == []
    )


def test_edit_updates_only_the_affected_leaf_and_its_ancestors():
    tree = SegmentTree.over([(10, 2), (10, 3), (10, 4)])
    tree.touch(14, 16, growth=5)
    assert tree.stale_regions() == [slice(10, 25)]
    assert tree.refreshed([[(15, 6)]]) is tree
    assert (tree.chars[1:], tree.tokens[1:]) == (
        [35, 25, 10, 10, 15, 10, 0],
        [12, 8, 4, 2, 6, 4, 0],
    )
