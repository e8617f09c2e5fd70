"""Detect near-duplicate documents with SimHash, using an exact, tiled comparison of fingerprints.

The Hamming distance between two fingerprints is at least the difference of their popcounts, and this holds
for each segment of the 64 bits separately. Distinct fingerprints are therefore packed into tiles by their
per-segment popcounts, and a tile pair is pruned when the total popcount difference exceeds the maximum
distance. The remaining pairs are compared exhaustively with XOR and popcount. Larger inputs use more
segments, which keeps the number of tiles per cell (popcount combination), and so the work per fingerprint, small.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    shiftleft,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from pulseward.llm.arrays import rebatch_by_bytes, concat_ranges
from pulseward.llm.components import find_connected_components, build_spanning_forest
from pulseward.llm.frames import (
    DOCUMENT_KEY,
    checkpoint,
    document_key_columns,
    clean_text_column,
    unique_column_name,
    join_document_results,
)
from pulseward.llm.tiles import join_tile_pairs, pack_tiles
from pulseward.llm.words import split_lowercase_words
from pulseward.relational import salted_join

SHINGLE_SEED = 42
_MAX_SEGMENTS = 16
_MAX_NEIGHBOUR_CELLS = 2048


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed integer.

    A shingle is ``shingle_words`` words, ASCII-lowercased and joined by spaces; a shorter text is a single
    shingle. A bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties give 0,
    and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches):
            yield pa.array(_compute_fingerprints(texts, shingle_words))

    return arrow_udf(fingerprint_batches, "long")(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    tile_rows: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with only ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the
    group's minimum id) and ``leads`` (whether the row is the group's representative). Texts with no words form
    a group like any other. A row with a null id still joins its group, but is the representative only if no
    member has an id. If different texts share the minimum id, the text hash breaks the tie.
    """
    fingerprinted = checkpoint(
        docs.select(
            *document_key_columns(),
            fingerprint(clean_text_column(), shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    distinct_fingerprints = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    components = find_connected_components(
        close_links(
            distinct_fingerprints.select("fingerprint"), max_distance, tile_rows
        )
    )
    with_root = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    representatives = with_root.groupBy("root").agg(F.min("first").alias("leader"))
    with_representative = salted_join(
        with_root.drop("first"), representatives, "root"
    ).drop("root")
    return salted_join(fingerprinted, with_representative, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from :func:`group_near_duplicates`: its representative."""
    group_col = unique_column_name(docs, "group")
    representatives = group_near_duplicates(docs, shingle_words, max_distance).where(
        "leads"
    )
    representatives = checkpoint(
        representatives.select(*DOCUMENT_KEY, col("fingerprint").alias(group_col)),
        "leaders",
    )
    row_counts = representatives.groupBy(*DOCUMENT_KEY, group_col).count()
    # Only representatives with duplicate rows need the second shuffle to deduplicate them.
    unique_rows, duplicate_rows = (
        join_document_results(docs, row_counts.where(condition).drop("count"), "inner")
        for condition in ("count = 1", "count > 1")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates([group_col])).drop(group_col)


def close_links(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 512
) -> DataFrame:
    """Return edges ``a``, ``b`` over distinct fingerprints with the same components as all pairs within ``max_distance``."""
    widths = _choose_segment_widths(fingerprints.count(), tile_rows, max_distance)
    strides = [
        math.prod(width + 1 for width in widths[:index]) for index in range(len(widths))
    ]
    cell = sum(
        bit_count(
            shiftrightunsigned(
                shiftleft("fingerprint", sum(widths[:index])), 64 - width
            )
        ).cast("long")
        * strides[index]
        for index, width in enumerate(widths)
    )
    tiles = pack_tiles(
        fingerprints.select(cell.alias("cell"), "fingerprint"),
        "cell",
        "fingerprint",
        tile_rows,
    )

    # An offset that overflows a segment's popcount range maps to an unrelated cell, which only costs an extra comparison.
    cell_offsets = sorted(
        {
            offset
            for offset in _iter_neighbour_cell_offsets(strides, max_distance)
            if offset >= 0
        }
    )
    neighbour_cells = explode(
        expr(
            f"transform(array({', '.join(f'{offset}L' for offset in cell_offsets)}), step -> cell + step)"
        )
    )
    candidate_cells = tiles.select(
        col("tile").alias("left_tile"),
        col("cell").alias("left_cell"),
        neighbour_cells.alias("cell"),
    )
    tile_pairs = candidate_cells.join(
        tiles.select("cell", col("tile").alias("right_tile")), "cell"
    )
    tile_pairs = tile_pairs.where("left_cell < cell OR left_tile <= right_tile")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _link_similar_fingerprints(
                    *(tile.values.to_numpy() for tile in pair), max_distance
                )
                for pair in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(build_spanning_forest(*np.hstack(edges))), names=["a", "b"]
            )

    joined_tiles = join_tile_pairs(tile_pairs, tiles, tiles).selectExpr(
        "left.fingerprint AS a", "right.fingerprint AS b"
    )
    # The edges chosen for a component depend on batch boundaries, which can change when a task is retried.
    # Checkpoint each task's complete output before a shuffle can mix results from two attempts.
    return checkpoint(
        joined_tiles.mapInArrow(compare_tiles, "a long, b long"), "close-links"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_lowercase_words(texts)
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    last_word = first_word + np.repeat(
        np.minimum(n_words, shingle_words) - 1, n_shingles
    )
    data = words.data.tobytes()
    byte_ranges = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], SHINGLE_SEED) for start, end in byte_ranges],
        "<u8",
    )

    # A per-text histogram of byte values gives the counts for eight bit positions at once.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view("<i8")


def _choose_segment_widths(
    num_fingerprints: int, tile_rows: int, max_distance: int
) -> list[int]:
    """Choose the fewest segments for which a random fingerprint's cell is expected to fit in one tile."""
    widths = [64]
    while (
        num_fingerprints
        * math.prod(math.comb(2 * width, width) / 4**width for width in widths)
        > tile_rows
    ):
        num_segments = len(widths) + 1
        num_neighbours = sum(
            2**k * math.comb(num_segments, k) * math.comb(max_distance, k)
            for k in range(num_segments + 1)
        )
        if num_segments > _MAX_SEGMENTS or num_neighbours > _MAX_NEIGHBOUR_CELLS:
            break
        widths = [(64 + index) // num_segments for index in range(num_segments)]
    return widths


def _iter_neighbour_cell_offsets(
    strides: list[int], max_distance: int
) -> Iterator[int]:
    """Yield the mixed-radix cell id offsets from changing the segment popcounts by at most ``max_distance`` in total."""
    if not strides:
        yield 0
        return
    for delta in range(-max_distance, max_distance + 1):
        for tail_offset in _iter_neighbour_cell_offsets(
            strides[1:], max_distance - abs(delta)
        ):
            yield delta * strides[0] + tail_offset


def _link_similar_fingerprints(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    within_distance = (
        np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
        <= max_distance
    )
    left_indices, right_indices = np.divmod(np.flatnonzero(within_distance), len(right))
    edges = left[left_indices], right[right_indices]
    return (
        build_spanning_forest(*edges)
        if len(left_indices) > len(left) + len(right)
        else edges
    )
