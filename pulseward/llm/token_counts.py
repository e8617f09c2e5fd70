"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree. A leaf is a short run of whole pre-tokens, and every node holds the
character and token counts of its subtree, so the root holds the document's totals. The leaves affected by
an edit are located by the character sums. Only those leaves are re-encoded, and only their ancestors updated.

Leaves end at the chunk boundaries of :func:`bpe.split_chunks`, which depend on the character on either side.
An edit's region therefore includes one character of context at each end, which keeps the counts exact.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, sort_array, struct, transform

from pulseward.llm.arrays import (
    to_struct_array,
    rebatch_by_bytes,
    slice_by_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from pulseward.llm.bpe import BATCH_BYTES, BpeTokenizer, split_chunks
from pulseward.llm.frames import broadcast_model, clean_text_column, with_struct_fields

EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"
_TOKEN_COUNT_SCHEMA = (
    "n_tokens long, token_tree struct<chars: array<int>, tokens: array<int>>"
)

# The character count and token count of one leaf.
Leaf = tuple[int, int]


def count_tokens(
    docs: DataFrame, tokenizer: BpeTokenizer, *, leaf_words: int = 16
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` required by :func:`apply_edits`. Both can be stored as Parquet."""
    tokenizer_broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, BATCH_BYTES):
            trees = [
                SegmentTree.over(leaves)
                for leaves in _encode_leaves(
                    texts, tokenizer_broadcast.value, leaf_words
                )
            ]
            yield to_struct_array(**_trees_to_columns(trees))

    return with_struct_fields(
        docs, arrow_udf(count_batches, _TOKEN_COUNT_SCHEMA)(clean_text_column())
    )


def apply_edits(
    docs: DataFrame, tokenizer: BpeTokenizer, *, leaf_words: int = 16
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, and update ``n_tokens`` and ``token_tree``.

    An edit (:data:`EDITS_SCHEMA`) replaces the code points from ``start`` up to ``end``, in the text produced
    by the preceding edits. Out-of-range positions are clamped, a null or smaller ``end`` inserts,
    a null ``replacement`` deletes, and an edit with a null ``start`` is ignored. A row whose tree is
    null or doesn't match its text length is recounted from scratch. ``n_reencoded`` is the number of code
    points that were re-encoded. ``tokenizer`` must be the one used to build the trees.
    """
    tokenizer_broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for row_slice in slice_by_bytes(columns[0], BATCH_BYTES):
                yield _apply_edits_to_batch(
                    *(column[row_slice].to_pylist() for column in columns),
                    tokenizer_broadcast.value,
                    leaf_words,
                )

    normalized_edits = transform(
        "edits", lambda edit: struct(edit["start"], edit["end"], edit["replacement"])
    )
    edit_udf = arrow_udf(
        edit_batches, f"text string, {_TOKEN_COUNT_SCHEMA}, n_reencoded long"
    )
    return with_struct_fields(
        docs,
        edit_udf(
            clean_text_column(), "token_tree", normalized_edits.cast(EDITS_SCHEMA)
        ),
    )


def with_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add an ``edits`` column from a log of ``doc_id``, ``edit_no``, ``start``, ``end`` and ``replacement``.

    Edits are deduplicated and sorted by those columns. Rows with a null id get no edits.
    """
    edit = struct("edit_no", "start", "end", "replacement")
    edits_df = edit_log.groupBy("doc_id").agg(
        sort_array(collect_set(edit)).alias("edits")
    )
    return docs.drop("edits").join(edits_df, "doc_id", "left")


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and node ``i`` has children ``2i``, ``2i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.stale: set[int] = set()

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "SegmentTree":
        """Build a tree from one or more leaves, padded with empty leaves to a power of two."""
        width = 1 << (len(leaves) - 1).bit_length()
        chars, tokens = (
            [0] * width + list(counts) + [0] * (width - len(leaves))
            for counts in zip(*leaves)
        )
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def touch(self, start: int, end: int, growth: int) -> None:
        """Merge the leaves covering an edit and its context into one stale leaf, whose token count is not yet known."""
        first = self._leaf_at(start - 1)
        last = self._leaf_at(end)
        chars = sum(self.chars[first : last + 1]) + growth
        for node in range(first, last + 1):
            self._set(node, (chars if node == first else 0, 0))
            self.stale.discard(node)
        if chars:
            self.stale.add(first)

    def stale_regions(self) -> list[slice]:
        """Return the text slices covered by stale leaves, from left to right."""
        regions = []
        for leaf in sorted(self.stale):
            ancestors = (leaf >> height for height in range(leaf.bit_length() - 1))
            start = sum(self.chars[node - 1] for node in ancestors if node % 2)
            regions.append(slice(start, start + self.chars[leaf]))
        return regions

    def refreshed(self, region_leaves: list[list[Leaf]]) -> "SegmentTree":
        """Replace the stale leaves and return the tree, rebuilding it only if there are too few adjacent empty leaves."""
        overflow = {}
        for first, leaves in zip(sorted(self.stale), region_leaves):
            if self.chars[first + 1 : first + len(leaves)] == [0] * (len(leaves) - 1):
                for node, leaf in enumerate(leaves, first):
                    self._set(node, leaf)
            else:
                overflow[first] = leaves
        self.stale = set()
        if not overflow:
            return self
        non_empty_nodes = (
            node
            for node in range(len(self.chars) // 2, len(self.chars))
            if self.chars[node]
        )
        return self.over(
            [
                leaf
                for n in non_empty_nodes
                for leaf in overflow.get(n, [(self.chars[n], self.tokens[n])])
            ]
        )

    def _leaf_at(self, position: int) -> int:
        node = 1
        position = min(max(position, 0), self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node

    def _set(self, node: int, leaf: Leaf) -> None:
        char_delta = leaf[0] - self.chars[node]
        token_delta = leaf[1] - self.tokens[node]
        while node and (char_delta or token_delta):
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _encode_leaves(
    texts: pa.Array, tokenizer: BpeTokenizer, leaf_words: int
) -> list[list[Leaf]]:
    """Encode texts into leaves. The last leaf includes the remainder, so a leaf splits only once it doubles in size."""
    chunks, offsets = split_chunks(texts)
    leaf_counts = np.maximum(np.diff(offsets) // leaf_words, 1)
    leaf_starts = np.repeat(offsets[:-1], leaf_counts) + leaf_words * concat_ranges(
        np.zeros_like(leaf_counts), leaf_counts
    )
    leaf_offsets = np.append(leaf_starts, len(chunks))
    chunk_sizes = pc.utf8_length(chunks).to_numpy(), tokenizer.count(chunks)
    leaves = list(
        zip(
            *(
                np.diff(sizes_to_offsets(sizes)[leaf_offsets]).tolist()
                for sizes in chunk_sizes
            )
        )
    )
    return [
        leaves[start:end]
        for start, end in pairwise(sizes_to_offsets(leaf_counts).tolist())
    ]


def _apply_edits_to_batch(
    texts: list[str],
    stored_trees: list,
    edit_lists: list,
    tokenizer: BpeTokenizer,
    leaf_words: int,
) -> pa.StructArray:
    """Apply all edits first, so that the stale regions of the whole batch are encoded in one call."""
    trees = [
        _restore_segment_tree(stored_tree, text)
        for stored_tree, text in zip(stored_trees, texts)
    ]
    texts = [
        _apply_text_edits(text, tree, edits or [])
        for text, tree, edits in zip(texts, trees, edit_lists)
    ]
    regions = [
        [text[region] for region in tree.stale_regions()]
        for text, tree in zip(texts, trees)
    ]
    encoded_regions = iter(
        _encode_leaves(
            pa.array(regions, pa.list_(pa.string())).flatten(), tokenizer, leaf_words
        )
    )
    trees = [
        tree.refreshed([next(encoded_regions) for _ in doc_regions])
        for tree, doc_regions in zip(trees, regions)
    ]
    n_reencoded = pa.array(
        [sum(map(len, doc_regions)) for doc_regions in regions], pa.int64()
    )
    return to_struct_array(
        text=pa.array(texts, pa.string()),
        **_trees_to_columns(trees),
        n_reencoded=n_reencoded,
    )


def _restore_segment_tree(stored_tree: dict | None, text: str) -> SegmentTree:
    if (
        stored_tree
        and stored_tree["chars"]
        and stored_tree["tokens"]
        and stored_tree["chars"][1:2] == [len(text)]
    ):
        return SegmentTree(stored_tree["chars"], stored_tree["tokens"])
    tree = SegmentTree.over([(0, 0)])
    tree.touch(0, 0, len(text))
    return tree


def _apply_text_edits(text: str, tree: SegmentTree, edits: list[dict | None]) -> str:
    for edit in edits:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"] or 0, start), len(text))
            replacement = edit["replacement"] or ""
            tree.touch(start, end, len(replacement) - (end - start))
            text = text[:start] + replacement + text[end:]
    return text


def _trees_to_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    int_list_type = pa.list_(pa.int32())
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "token_tree": to_struct_array(
            chars=pa.array([tree.chars for tree in trees], int_list_type),
            tokens=pa.array([tree.tokens for tree in trees], int_list_type),
        ),
    }
