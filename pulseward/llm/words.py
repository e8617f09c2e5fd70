"""Vectorized word splitting, hashing and removal over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulseward.llm.arrays import (
    changes,
    combine_hashes,
    sizes_to_offsets,
    pack_ragged,
    concat_ranges,
    unpack_ragged,
)

# Sets of bytes to use as word separators.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> Words:
    """Split non-null texts into words. In ``data``, one space follows each text."""
    data, text_offsets = unpack_ragged(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
    is_word_byte = np.frombuffer(
        data.tobytes().translate(bytes(code not in separators for code in range(256))),
        bool,
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def split_lowercase_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> Words:
    """Split texts into words, lowercasing A-Z only. In ``data``, exactly one space follows each word."""
    words = split_words(texts, separators)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(words.data.tobytes().translate(translation_table), np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[words.ends] = True
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    return Words(
        data[keep_mask], word_offsets[:-1], word_offsets[1:] - 1, words.offsets
    )


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading eight bytes at a time."""
    padded = np.append(words.data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    sizes = words.ends - words.starts
    hashes = combine_hashes(
        sizes.view(np.uint64),
        uint64_view[words.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
    )
    long_words = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, n_extra_chunks)
    byte_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
    extra_chunks = (
        uint64_view[words.starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
    )
    np.add.at(
        hashes, word_indices, combine_hashes(byte_offsets.view(np.uint64), extra_chunks)
    )
    return hashes


class WordRemovalResult(NamedTuple):
    """Texts after word removal, and a ragged array of the removed word ranges, relative to the start of each text."""

    texts: pa.Array
    n_removed: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def remove_word_ranges(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> WordRemovalResult:
    """Remove possibly overlapping ranges of batch-level word indices from the texts, preserving surrounding whitespace."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    is_range_start = changes(rows) | (starts > np.roll(running_max_end, 1))
    rows = rows[is_range_start]
    starts = starts[is_range_start]
    ends = running_max_end[np.roll(is_range_start, -1)]
    range_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    # words.data has one extra byte per preceding text, so subtract the row index to get offsets into the texts.
    data, text_offsets = unpack_ragged(texts)
    byte_ranges = np.column_stack(
        [words.starts[starts] - rows, words.ends[ends - 1] - rows]
    )
    segment_sizes = np.diff(byte_ranges.ravel(), prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    return WordRemovalResult(
        pack_ragged(
            retained_bytes,
            text_offsets - sizes_to_offsets(segment_sizes[1::2])[range_offsets],
            pa.string(),
        ),
        np.diff(sizes_to_offsets(ends - starts)[range_offsets]),
        starts - words.offsets[rows],
        ends - words.offsets[rows],
        range_offsets,
    )
