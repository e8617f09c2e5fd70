"""Byte-pair encoding (BPE) and decoding using the vocabulary of a byte-level ``tokenizer.json``.

Short words are merged using contiguous arrays of part boundaries and adjacent-pair ranks: find the
lowest rank, remove that boundary, recompute the two neighbouring ranks, and repeat. Words with the
same number of parts are stacked into one matrix, so each step is vectorized with NumPy.

Texts are first split into *chunks*, each a word with its leading whitespace. Pre-tokens never cross
a chunk boundary, so a worker encodes each distinct chunk once and caches the result. Normalization
and pre-tokenization follow the rules in the file and are delegated to the ``tokenizers`` package,
because those rules depend on its Unicode tables.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from pulseward.llm.arrays import (
    to_list_array,
    to_struct_array,
    rebatch_by_bytes,
    sizes_to_offsets,
    pack_ragged,
    concat_ranges,
    unpack_ragged,
)
from pulseward.llm.frames import broadcast_model, clean_text_column, with_struct_fields

# Words longer than this many bytes are merged with a heap, because repeated scanning takes quadratic time.
SHORT_WORD = 64
BATCH_BYTES = 4 << 20
_MEMO_BYTES = 24 << 20
_DECODED_ROWS = 256
_NO_MERGE = np.iinfo(np.int32).max
_DELETED = -1

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = sorted(
    {chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()}
)
_PROBE = "It's 1234,\n\n  so.\r\n\tÉ  end \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class MergeTable:
    """BPE merge rules, applied to words represented as ragged arrays of symbol ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            np.int64,
        )
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets. The lowest-ranked pair merges first; ties go to the leftmost."""
        parts = symbols.astype(np.int64)
        sizes = np.diff(offsets)
        self._merge_short(
            parts, offsets[:-1][sizes <= SHORT_WORD], sizes[sizes <= SHORT_WORD]
        )
        for word_idx in np.flatnonzero(sizes > SHORT_WORD):
            self._merge_long(parts[offsets[word_idx] : offsets[word_idx + 1]])
        keep_mask = parts != _DELETED
        return parts[keep_mask].astype(np.int32), sizes_to_offsets(keep_mask)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def _merge_short(
        self, parts: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge short words in place, storing each token id in ``parts`` at the position of its first symbol.

        The matrix shrinks by one column per iteration, and a word is added when the width equals its length.
        """
        max_width = int(sizes.max(initial=0))
        bounds = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 1, -1):
            new_bounds = starts[sizes == width, None] + np.arange(width)
            bounds = np.vstack([bounds, new_bounds])
            ranks = np.vstack(
                [
                    ranks,
                    self._rank(
                        parts[new_bounds], np.roll(parts[new_bounds], -1, axis=1)
                    ),
                ]
            )
            ranks[:, -1] = _NO_MERGE

            best = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best)), best] != _NO_MERGE
            bounds = bounds[can_merge]
            ranks = ranks[can_merge]
            best = best[can_merge]
            rows = np.arange(len(best))
            parts[bounds[rows, best]] = self._merged[ranks[rows, best]]
            parts[bounds[rows, best + 1]] = _DELETED

            keep_mask = np.arange(width) != best[:, None] + 1
            bounds = bounds[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            for left in (np.maximum(best - 1, 0), best):
                right = np.minimum(left + 1, width - 2)
                ranks[rows, left] = self._rank(
                    parts[bounds[rows, left]], parts[bounds[rows, right]]
                )

    def _merge_long(self, parts: np.ndarray) -> None:
        """Merge one long word in place, using a min-heap of ranks and a doubly linked list of parts."""
        size = len(parts)
        ranks = [*self._rank(parts[:-1], parts[1:]).tolist(), _NO_MERGE]
        prevs = list(range(-1, size))
        nexts = list(range(1, size + 1))
        heap = sorted(zip(ranks, range(size)))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = nexts[pos]
            parts[pos], parts[right], ranks[right] = (
                self._merged[rank],
                _DELETED,
                _NO_MERGE,
            )
            nexts[pos], prevs[nexts[right]] = nexts[right], pos
            for left in {max(prevs[pos], 0), pos}:
                ranks[left] = (
                    int(self._rank(parts[left], parts[nexts[left]]))
                    if nexts[left] < size
                    else _NO_MERGE
                )
                heapq.heappush(heap, (ranks[left], left))


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from the ``tokenizer.json`` at ``path``.

    Special-token strings in the input are encoded as special tokens unless ``special_as_text`` is set,
    which it should be for untrusted text. No extra tokens are inserted, and no truncation or padding is
    applied. Files that require unsupported features raise ``ValueError``.
    """

    def __init__(self, path: str, *, special_as_text: bool = False):
        raw_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(raw_json)
        hf_tokenizer = Tokenizer.from_str(raw_json)
        _validate_tokenizer_spec(spec, path)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ignored = {
            token["content"]
            for token in spec["added_tokens"]
            if token["special"] and special_as_text
        }

        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._whole_tokens = {
            token: token_id
            for token, token_id in added_tokens.items()
            if token not in ignored
        }
        longest_first = sorted(self._whole_tokens, key=len, reverse=True)
        self._whole_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._merges = MergeTable(vocabulary, spec["model"]["merges"])
        self._inner_symbol, self._final_symbol = (
            np.array(
                [
                    vocabulary.get(chr(code) + ending, _DELETED)
                    for code in range(ord(max(_BYTE_OF)) + 1)
                ]
            )
            for ending in ("", suffix)
        )

        tokens = {
            token_id: token for token, token_id in (vocabulary | added_tokens).items()
        }
        self._restores_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._restores_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(tokens[i]) if i in tokens else None
                for i in range(max(tokens) + 1)
            ]
        )
        self._forget()

        chunks = split_chunks(pa.array([_PROBE]))[0].to_pylist()
        if [
            word for chunk in chunks for word in self._pre_tokens(chunk)
        ] != self._pre_tokens(_PROBE):
            raise ValueError(f"{path}: its pre-tokens depend on the words around them")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of token ids. The texts must be non-null."""
        chunks, offsets = split_chunks(texts)
        starts, sizes = self._look_up(chunks)
        return to_list_array(
            self._memo_ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[offsets],
        )

    def count(self, chunks: pa.Array) -> np.ndarray:
        """Return the token count of each chunk produced by :func:`split_chunks`."""
        return self._look_up(chunks)[1]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids. Null and unknown ids are skipped, and a null list yields an empty string."""
        ids = id_lists.flatten().fill_null(_DELETED).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        valid_offsets = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        tokens = to_list_array(
            tokens.drop_null(),
            valid_offsets[
                sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _forget(self) -> None:
        self._memo_chunks = pa.array([], pa.string())
        self._memo_ids, self._memo_offsets = np.empty(0, np.int32), np.zeros(
            1, np.int64
        )

    def _look_up(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's cache offset and token count, encoding and caching any cache misses first."""
        if self._memo_chunks.nbytes > _MEMO_BYTES:
            self._forget()
        dict_array = pc.dictionary_encode(chunks)
        cache_to_dict = (
            pc.index_in(self._memo_chunks, dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        entries = np.full(len(dict_array.dictionary), -1)
        entries[cache_to_dict[cache_to_dict >= 0]] = np.flatnonzero(cache_to_dict >= 0)
        cache_misses = dict_array.dictionary.filter(entries < 0)
        entries[entries < 0] = len(self._memo_chunks) + np.arange(len(cache_misses))

        ids, offsets = self._encode_chunks(cache_misses.to_numpy(zero_copy_only=False))
        self._memo_chunks = pa.concat_arrays([self._memo_chunks, cache_misses])
        self._memo_offsets = np.append(
            self._memo_offsets, offsets[1:] + len(self._memo_ids)
        )
        self._memo_ids = np.append(self._memo_ids, ids)
        # Arrow would otherwise retain the pages of its hash tables and the old cache, which are as large as the cache.
        pa.default_memory_pool().release_unused()
        starts = self._memo_offsets[entries]
        ends = self._memo_offsets[entries + 1]
        indices = dict_array.indices.to_numpy()
        return starts[indices], (ends - starts)[indices]

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _encode_chunks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = []
        chunk_offsets = [0]
        added_token_ids = {}
        for chunk in chunks:
            for segment in self._whole_pattern.split(chunk):
                if segment in self._whole_tokens:
                    # Any single symbol works as a placeholder, because single-symbol words are never merged.
                    added_token_ids[len(words)] = self._whole_tokens[segment]
                    words.append("?")
                else:
                    words += self._pre_tokens(segment)
            chunk_offsets.append(len(words))

        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_symbol[code_points]
        symbols[offsets[1:] - 1] = self._final_symbol[code_points[offsets[1:] - 1]]
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        ids, offsets = self._merges.apply(symbols, offsets)
        return ids, offsets[chunk_offsets]


def encode(
    docs: DataFrame, tokenizer: BpeTokenizer, *, decode_again: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column. With ``decode_again``, also add ``decoded`` to show any round-trip loss."""
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, BATCH_BYTES):
            ids = tokenizer_bc.value.encode(texts)
            yield to_struct_array(
                token_ids=ids,
                **({"decoded": tokenizer_bc.value.decode(ids)} if decode_again else {}),
            )

    schema = (
        "token_ids array<int>, decoded string"
        if decode_again
        else "token_ids array<int>"
    )
    return with_struct_fields(
        docs, arrow_udf(encode_batches, schema)(clean_text_column())
    )


def decode(rows: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped,
    a null list yields an empty string, and invalid UTF-8 bytes become replacement characters.
    """
    tokenizer_bc = broadcast_model(rows.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODED_ROWS):
                yield tokenizer_bc.value.decode(id_lists[start : start + _DECODED_ROWS])

    return rows.withColumn("decoded", arrow_udf(decode_batches, "string")("token_ids"))


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever ASCII whitespace follows a character that is definitely not whitespace.

    Returns a flat array of chunks and the per-text offsets into it. Each split point depends only on
    the two adjacent characters.
    """
    data, text_offsets = unpack_ragged(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(splits[1:] & (data >= 0x80)) + 1
    splits[after_multibyte] = ~np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)
    splits[text_offsets] = True
    splits = np.flatnonzero(splits)
    return pack_ragged(data, splits, pa.string()), np.searchsorted(splits, text_offsets)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_BYTE_OF.get, token))
        if _BYTE_OF.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer_spec(spec: dict, path: str) -> None:
    model = spec["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported))
        or "ByteLevel" not in str(spec["pre_tokenizer"])
    ):
        raise ValueError(f"{path}: only plain byte-level BPE is supported")
    suffixes = ("", model.get("end_of_word_suffix") or "")
    if any(
        symbol + suffix not in model["vocab"]
        for symbol in _BYTE_OF
        for suffix in suffixes
    ):
        raise ValueError(f"{path}: some bytes have no token")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"{path}: its decoder is not supported")
    for token in spec["added_tokens"]:
        needs_context = (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
            and spec["normalizer"]
        )
        if needs_context or re.search(r"\s", token["content"]):
            raise ValueError(
                f"{path}: the added token {token['content']!r} depends on the text around it"
            )
