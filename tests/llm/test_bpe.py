"""Test BPE encoding and decoding against the reference ``tokenizers`` package."""

import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulseward.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    load_sample_rows,
    sha256,
    with_clashing_columns,
)
from tests.support import data_dir

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
parametrize_vocabulary = pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])


@cache
def both(name):
    return bpe.BpeTokenizer(bpe.resolve_tokenizer_path(name)), Tokenizer.from_file(
        bpe.resolve_tokenizer_path(name)
    )


def assert_matches_reference_tokenizer(name, texts):
    tokenizer, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@parametrize_vocabulary
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.text("ast' \n\t1.!Σ\u00a0\u2003\u0301\x85\x1c\u1680\u205f"),
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_vocabulary
def test_merge_ties_and_lengths_around_short_word_threshold(name):
    rng = random.Random(0)
    sizes = (1, 2, 3, bpe.SHORT_WORD - 1, bpe.SHORT_WORD, bpe.SHORT_WORD + 1, 5000)
    assert_matches_reference_tokenizer(
        name,
        EDGE_CASE_TEXTS
        + [
            "".join(rng.choices(alphabet, k=size))
            for size in sizes
            for alphabet in ("a", "=", "thein", "éß語")
        ],
    )


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 10)
    for texts in (["the first batch"], ["the second batch"], ["the first again"]):
        assert_matches_reference_tokenizer(WORD_LEVEL, texts)


def test_special_tokens_can_be_encoded_as_plain_text():
    tokenizer = bpe.BpeTokenizer(
        bpe.resolve_tokenizer_path(BYTE_LEVEL), special_as_text=True
    )
    encoded = tokenizer.encode(pa.array(["<|endoftext|>"]))
    assert len(encoded[0]) > 1 and tokenizer.decode(encoded).to_pylist() == [
        "<|endoftext|>"
    ]


@pytest.mark.parametrize(
    ("section", "option", "value"),
    [("model", "dropout", 0.1), ("pre_tokenizer", "add_prefix_space", True)],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, section, option, value):
    config = json.loads(Path(bpe.resolve_tokenizer_path(BYTE_LEVEL)).read_text())
    config[section][option] = value
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="changed.json"):
        bpe.BpeTokenizer(str(tmp_path / "changed.json"))


@pytest.mark.side_by_side
def test_round_trip_query_matches_reference_on_sample_documents(spark):
    reference = both(WORD_LEVEL)[1]
    encoded = [
        (row["doc_id"], reference.encode(row["text"], add_special_tokens=False).ids)
        for row in load_sample_rows("documents")
    ]
    assert sorted(
        map(tuple, queries.round_trip_tokens(spark, data_dir("sf0.001")).collect())
    ) == sorted(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    )


@pytest.mark.side_by_side
def test_edge_case_rows_round_trip_losslessly(spark):
    tokenizer = both(BYTE_LEVEL)[0]
    rows = [
        (None, None),
        (1, "same"),
        (1, "same"),
        (2, "long text " * 100_000),
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    result = collect_and_check_passthrough(
        bpe.decode(
            bpe.encode(with_clashing_columns(documents(spark, rows)), tokenizer),
            tokenizer,
        )
    )
    assert len(result) == len(rows) and all(
        row["decoded"] == (row["text"] or "") for row in result
    )
    assert (
        bpe.encode(documents(spark, []), tokenizer, decode_again=True).collect() == []
    )


@pytest.mark.side_by_side
def test_decode_handles_nulls_unknown_ids_and_truncated_utf8(spark):
    tokenizer, reference = both(BYTE_LEVEL)
    partial_emoji_id = reference.encode("😀").ids[0]
    tokens_df = spark.sql(
        f"FROM VALUES (NULL), (array(64, NULL, -1, 999999, 65)), (array({partial_emoji_id})) AS t(token_ids) SELECT *"
    )
    assert [row.decoded for row in bpe.decode(tokens_df, tokenizer).collect()] == [
        "",
        "ab",
        "�",
    ]
