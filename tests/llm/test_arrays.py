"""Test the vectorized helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pulseward.llm.arrays import slice_by_bytes, stable_argsort
from pulseward.llm.words import (
    NON_ALPHANUMERIC,
    split_lowercase_words,
    hash_words,
    split_words,
)

texts = st.lists(st.text("abAZ é\x00\n\t,😀", max_size=40), max_size=6)


def to_word_lists(words) -> list[list[bytes]]:
    flat_words = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@given(st.lists(st.integers(0, 5) | st.integers(2**64 - 6, 2**64 - 1)))
def test_stable_argsort_handles_keys_differing_only_in_low_bits(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@given(texts)
def test_word_splitting_matches_python_split_and_regex(batch):
    column = pa.array(["skipped", *batch])[1:]
    assert to_word_lists(split_words(column)) == [
        text.encode().split() for text in batch
    ]
    lowercase_words = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in batch
    ]
    assert (
        to_word_lists(split_lowercase_words(column, NON_ALPHANUMERIC))
        == lowercase_words
    )


@given(st.lists(st.text("a\x00", min_size=1, max_size=26), max_size=30))
def test_word_hashes_are_consistent_and_collision_free(words):
    hashes = hash_words(split_words(pa.array([" ".join(words)]))).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_slice_by_bytes_respects_limit_without_splitting_texts():
    column = pa.array(["aaa", "", "bb", "c" * 50, "d"])
    assert [column[part].to_pylist() for part in slice_by_bytes(column, 5)] == [
        ["aaa", "", "bb"],
        ["c" * 50],
        ["d"],
    ]
