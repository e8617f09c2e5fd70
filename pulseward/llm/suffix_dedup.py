"""Remove repeated byte strings using suffix arrays and longest previous factors (LPF).

The longest previous factor of a position is the longest string starting there that also starts at an
earlier position. In suffix order, its source is the previous or next suffix with a smaller position
(Crochemore and Ilie, 2008). A *window* of ``min_bytes`` is therefore a duplicate if and only if its factor
is at least that long, and the first occurrence of a repeat is the source of such a factor.

No corpus-wide suffix array is built. Each window has an *anchor* (a minimizer, Roberts et al., 2004): its
substring of about a third of the window length with the smallest hash. Equal windows have equal anchors:

1. Only the anchor hashes are counted. The windows of an anchor that occurs once are unique.
2. The remaining text is split into *pieces*, each holding the consecutive windows of one anchor. Equal
   pieces are combined before the shuffle, and only their first and last occurrence enter a suffix array.
3. A hot anchor with too many distinct pieces, such as part of a very common line, is replaced by
   longer anchors, and ultimately by the windows themselves.
4. The pieces of some hundred anchors form a shard, whose suffixes are sorted by their bytes.

Hashes only determine which windows are compared, so a collision costs time but never changes the result.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    get,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pulseward.llm.arrays import (
    slice_by_bytes,
    changes,
    combine_hashes,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sliding_minimum,
    unpack_ragged,
    rebatch_by_key,
)
from pulseward.llm.frames import (
    DOCUMENT_KEY,
    checkpoint,
    document_key_columns,
    join_document_results,
)
from pulseward.llm.spans import let, span
from pulseward.relational import aggregate, project, salted_join, union_by_name

# Long texts are split into overlapping passages of this many windows, to bound the size of every list and array.
_WINDOWS_PER_PASSAGE = 1 << 16
_HASHED_BYTES, _SORTED_BYTES = 1 << 16, 1 << 19
# The windows of a hot anchor are split across this many longer anchors.
_FAN_OUT = 12
_MAX_BROADCAST_ANCHORS = 1_000_000
_SHARD_BYTES = 1 << 17

_ANCHORED_PIECE_SCHEMA = (
    "doc_id long, text_hash long, start long, n_windows long, anchor long"
)
_WINDOW_RANGE_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    keep_first: bool = True,
    max_pieces: int = 1024,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts at an earlier position.

    Positions are ordered by ``doc_id`` and then by offset, so repeats within a document count, including
    overlapping ones. If ``keep_first`` is false, the first occurrence is removed too. Substrings are matched
    against the original input and never cross documents. Adds ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans`` and the remaining ``kept_bytes``, and replaces ``text`` with the decoded ``kept_bytes``,
    using U+FFFD where a removal splits a character.

    Rows with the same id and text count as one document. Different texts with the same id are ordered by hash,
    and rows with a null id are not matched. Each anchor contributes at most ``max_pieces`` pieces to a shard.
    """
    if min_bytes < 1 or max_pieces < 1:
        raise ValueError("min_bytes and max_pieces must be positive")
    candidates = checkpoint(
        _find_candidate_passages(_split_into_passages(docs, min_bytes), min_bytes),
        "candidates",
    )
    pieces = _build_balanced_pieces(candidates, min_bytes, max_pieces)
    shards = pieces.repartition("anchor").sortWithinPartitions("anchor")
    retained_windows = shards.mapInArrow(
        partial(_iter_retained_windows, min_bytes, keep_first), _WINDOW_RANGE_SCHEMA
    )
    removals = checkpoint(
        _compute_removed_spans(candidates, retained_windows, min_bytes), "removals"
    )

    spans = col("removed_spans")
    annotated_df = join_document_results(docs, removals.hint("shuffle_hash"))
    annotated_df = annotated_df.withColumn(
        "removed_spans", coalesce(spans, array().cast(_SPANS_SCHEMA))
    )
    deduplicated_df = annotated_df.withColumns(
        {
            "n_bytes": F.length(_text_as_binary()).cast("long"),
            "n_removed": F.aggregate(
                spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
            ),
            "kept_bytes": when(
                F.size(spans) > 0, _remove_spans(_text_as_binary(), spans)
            ).otherwise(_text_as_binary()),
        }
    )
    return deduplicated_df.withColumn(
        "text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by ``depth`` bytes. Return the order and the longest common prefix (LCP) array.

    Suffixes are sorted by their first eight bytes as integers, and then by all bytes in cache-sized blocks.
    """
    windows = np.ndarray(max(len(data) - depth + 1, 0), f"S{depth}", data, strides=(1,))
    uint64_view = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    prefixes = uint64_view[starts] >> np.uint64(8 * max(8 - depth, 0))
    order = np.argsort(prefixes)
    lcp = np.zeros(len(starts), np.int64)
    group_starts = np.flatnonzero(changes(prefixes[order]))
    block_offsets = [
        *group_starts[changes(group_starts * depth // _SORTED_BYTES)].tolist(),
        len(starts),
    ]
    for low, high in zip(block_offsets, block_offsets[1:]):
        # Include the preceding suffix: it sorts first, and is needed for the LCP of the block's first suffix.
        block = order[max(low - 1, 0) : high]
        block[:] = block[np.argsort(windows[starts[block]], kind="stable")]
        rows = windows[starts[block]].view(np.uint8).reshape(-1, depth)
        mismatches = rows[1:] != rows[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[high - len(first_mismatch) : high] = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, depth
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each sorted suffix's longest previous factor, and the rank of its source.

    ``lcp`` is each suffix's common prefix length with its predecessor. Factors below ``min_length`` count as 0.
    """
    left_ranks, left_lcp = _find_previous_smaller(positions, lcp, min_length)
    right_ranks, right_lcp = _find_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    right_ranks = len(positions) - 1 - right_ranks[::-1]
    right_lcp = right_lcp[::-1]
    return np.maximum(left_lcp, right_lcp), np.where(
        left_lcp >= right_lcp, left_ranks, right_ranks
    )


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's nearest predecessor with a smaller position, and their LCP, by pointer jumping."""
    links = np.arange(len(positions)) - 1
    link_lcp = np.where(lcp >= min_length, lcp, 0)
    active = np.flatnonzero(link_lcp)
    while len(
        active := active[
            (link_lcp[active] > 0) & (positions[links[active]] > positions[active])
        ]
    ):
        skipped = links[active]
        links[active], link_lcp[active] = links[skipped], np.minimum(
            link_lcp[active], link_lcp[skipped]
        )
    return links, link_lcp


def _text_as_binary() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _get_anchor_length(length: int) -> int:
    """Return the largest power of two not exceeding a third of the window length, and at least 1."""
    return 1 << max(length // 3, 1).bit_length() - 1


def _build_span(start: Column, end: Column) -> Column:
    return span(start, end)


def _slice_bytes(data: Column, start: Column, size: Column) -> Column:
    return substring(data, (start + 1).cast("int"), size.cast("int"))


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gaps(text_bytes: Column) -> Column:
        zero = lit(0).cast("long")
        size = F.length(text_bytes).cast("long")
        gaps = zip_with(
            array_prepend(spans["end"], zero),
            array_append(spans["start"], size),
            _build_span,
        )
        return transform(
            gaps,
            lambda gap: _slice_bytes(
                text_bytes, gap["start"], gap["end"] - gap["start"]
            ).cast("string"),
        )

    return array_join(let(data, extract_gaps), "").cast("binary")


def _split_into_passages(docs: DataFrame, length: int) -> DataFrame:
    def build_passages(data: Column) -> Column:
        starts = sequence(
            lit(0).cast("long"), F.length(data) - length, lit(_WINDOWS_PER_PASSAGE)
        )
        size = lit(_WINDOWS_PER_PASSAGE + length - 1)
        passages = transform(
            starts,
            lambda start: struct(
                start.alias("start"), _slice_bytes(data, start, size).alias("data")
            ),
        )
        return when(F.length(data) >= length, passages)

    keyed_df = docs.where(col("doc_id").isNotNull()).select(
        *document_key_columns(), _text_as_binary().alias("whole")
    )
    return keyed_df.select(*DOCUMENT_KEY, inline(let(col("whole"), build_passages)))


def _find_candidate_passages(passages: DataFrame, length: int) -> DataFrame:
    """Return the ranges of ``passages`` in which every window's anchor occurs more than once."""
    occurrences = passages.mapInArrow(
        partial(_emit_anchor_occurrences, length),
        f"{_ANCHORED_PIECE_SCHEMA}, known boolean",
    )
    shared_windows = (
        occurrences.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_find_shared_windows, _WINDOW_RANGE_SCHEMA)
    )
    boundaries_df = aggregate(
        shared_windows.repartition(*DOCUMENT_KEY),
        [*DOCUMENT_KEY, f"start - start % {_WINDOWS_PER_PASSAGE} AS passage"],
        starts="sort_array(collect_set(start))",
        ends="sort_array(collect_set(end))",
    )
    # Merge adjacent pieces by dropping the boundaries that are both an end and a start.
    runs = zip_with(
        array_except("starts", "ends"), array_except("ends", "starts"), _build_span
    )
    runs = checkpoint(
        boundaries_df.select(
            *DOCUMENT_KEY, col("passage").alias("start"), runs.alias("runs")
        ),
        "anchors",
    )

    def extract_candidate(data: Column, run: Column) -> Column:
        text = _slice_bytes(
            data, run["start"] - col("start"), run["end"] - run["start"] + length - 1
        )
        return struct(run["start"].alias("first_window"), text.alias("stretch"))

    candidates = let(
        col("data"),
        lambda data: transform("runs", lambda run: extract_candidate(data, run)),
    )
    joined_df = passages.join(runs.hint("shuffle_hash"), [*DOCUMENT_KEY, "start"])
    return joined_df.select(*DOCUMENT_KEY, inline(candidates)).toDF(*passages.columns)


def _emit_anchor_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pieces without their bytes. Per batch, occurrences of an anchor beyond two are salted and marked ``known``."""
    for batch in filter(len, batches):
        pieces = pa.Table.from_batches(_iter_anchored_pieces(length, False, [batch]))
        anchors = pieces["anchor"].to_numpy()
        order = np.argsort(anchors)
        is_known_repeat = np.zeros(len(pieces), bool)
        is_known_repeat[order[2:]] = anchors[order[2:]] == anchors[order[:-2]]
        salted_keys = combine_hashes(
            pieces["doc_id"].to_numpy().view(np.uint64),
            np.arange(len(pieces), dtype=np.uint64),
        )
        partition_keys = np.where(is_known_repeat, salted_keys.view(np.int64), anchors)
        keyed_pieces = (
            pieces.drop_columns("anchor")
            .append_column("anchor", [partition_keys])
            .append_column("known", [is_known_repeat])
        )
        yield from keyed_pieces.combine_chunks().to_batches()


def _find_shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pieces in rebatch_by_key(batches, "anchor"):
        is_group_start = changes(pieces["anchor"].to_numpy())
        shared_pieces = pieces.filter(
            pieces["known"].to_numpy() | ~(is_group_start & np.roll(is_group_start, -1))
        )
        ends = shared_pieces["start"].to_numpy() + shared_pieces["n_windows"].to_numpy()
        yield from shared_pieces.select([*DOCUMENT_KEY, "start"]).append_column(
            "end", [ends]
        ).to_batches()


def _iter_anchored_pieces(
    length: int, with_data: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"], _HASHED_BYTES):
            yield _split_at_anchors(batch[row_slice], length, with_data)


def _split_at_anchors(
    passages: pa.RecordBatch, length: int, with_data: bool
) -> pa.RecordBatch:
    """Return one row per run of windows with the same anchor position. The leftmost anchor is used on ties."""
    data, offsets = unpack_ragged(passages["data"])
    anchor_length = _get_anchor_length(length)
    hashed_bytes = min(anchor_length, 8)
    hashes = np.ndarray(
        len(data) - hashed_bytes + 1, f"<u{hashed_bytes}", data, strides=(1,)
    ).astype(np.uint64)
    if hashed_bytes == anchor_length:
        hashes = combine_hashes(hashes, ~hashes)
    while hashed_bytes < anchor_length:
        hashes = combine_hashes(hashes[:-hashed_bytes], hashes[hashed_bytes:])
        hashed_bytes = 2 * hashed_bytes
    sort_keys = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = sliding_minimum(sort_keys, length - anchor_length + 1)

    ends = offsets[1:] - length + 1
    boundaries = np.unique(
        np.concatenate([np.flatnonzero(changes(minimizers)), offsets[:-1], ends])
    )
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    within_passage = boundaries[:-1] < ends[rows]
    rows, starts, n_windows = (
        rows[within_passage],
        boundaries[:-1][within_passage],
        np.diff(boundaries)[within_passage],
    )
    anchor_positions = minimizers[starts].astype(np.uint32).astype(np.int64)
    columns = {name: passages[name].take(rows) for name in DOCUMENT_KEY}
    columns["start"] = passages["start"].to_numpy()[rows] + starts - offsets[rows]
    columns |= {
        "n_windows": n_windows,
        "anchor": hashes[anchor_positions].view(np.int64),
    }
    if with_data:
        raw_bytes = data.tobytes()
        stops = starts + n_windows + length - 1
        pieces = [
            raw_bytes[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        columns |= {
            "anchor_at": anchor_positions - starts,
            "data": pa.array(pieces, pa.binary()),
        }
    return pa.record_batch(columns)


def _build_balanced_pieces(
    candidates: DataFrame, length: int, max_pieces: int
) -> DataFrame:
    """Return the distinct pieces with their ``first`` and ``last`` positions, splitting hot anchors to limit skew."""
    raw_pieces = candidates.mapInArrow(
        partial(_iter_anchored_pieces, length, True),
        f"{_ANCHORED_PIECE_SCHEMA}, anchor_at long, data binary",
    )
    position_expr = "struct(doc_id, text_hash, start)"
    pieces = project(
        raw_pieces,
        "anchor",
        "anchor_at",
        "data",
        first=position_expr,
        last=position_expr,
    )
    balanced_dfs = []
    n_anchor_offsets = length - _get_anchor_length(length) + 1
    while True:
        pieces = aggregate(
            pieces,
            ["anchor", "anchor_at", "data"],
            first="min(first)",
            last="max(last)",
        )
        if n_anchor_offsets == 1:
            return union_by_name(*balanced_dfs, pieces)
        pieces = checkpoint(pieces, "pieces")
        hot_anchors = checkpoint(
            pieces.groupBy("anchor").count().where(col("count") > max_pieces), "crowded"
        )
        if not (n_hot_anchors := hot_anchors.count()):
            return union_by_name(*balanced_dfs, pieces)
        if n_hot_anchors <= _MAX_BROADCAST_ANCHORS:
            joined_df = pieces.join(broadcast(hot_anchors), "anchor", "left")
        else:
            joined_df = salted_join(pieces, hot_anchors, "anchor", "left")
        balanced_dfs.append(joined_df.where("count IS NULL").drop("count"))
        n_anchor_offsets = math.ceil(n_anchor_offsets / _FAN_OUT)
        pieces = _with_longer_anchors(
            joined_df.where("count IS NOT NULL"), length, n_anchor_offsets
        )


def _with_longer_anchors(
    pieces: DataFrame, length: int, n_anchor_offsets: int
) -> DataFrame:
    """Group each piece's windows by the anchor's offset within the window, ``n_anchor_offsets`` offsets per group.

    The bytes common to all windows of a group become their new anchor. Like the previous anchor,
    it depends only on the window's content.
    """
    last_window_expr = f"(length(data) - {length})"
    bands_expr = f"sequence((anchor_at - {last_window_expr}) div {n_anchor_offsets}, anchor_at div {n_anchor_offsets})"
    banded_df = project(
        project(pieces, "*", band=f"explode({bands_expr})"),
        "data",
        "first",
        "last",
        core=f"anchor_at - band * {n_anchor_offsets}",
        low=f"greatest(core - {n_anchor_offsets - 1}, 0)",
        high=f"least(core, {last_window_expr})",
    )
    return project(
        banded_df,
        anchor=f"xxhash64(substring(data, int(core) + 1, {length - n_anchor_offsets + 1}))",
        anchor_at="core - low",
        data=f"substring(data, int(low) + 1, int(high - low) + {length})",
        **{
            column: f"struct({column}.doc_id, {column}.text_hash, {column}.start + low AS start)"
            for column in ("first", "last")
        },
    )


def _iter_retained_windows(
    length: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"], _SHARD_BYTES)
    )
    for shard in rebatch_by_key(slices, "anchor"):
        yield _find_retained_windows(shard.flatten(), length, keep_first)


def _find_retained_windows(
    shard: pa.Table, length: int, keep_first: bool
) -> pa.RecordBatch:
    """Return runs of windows with no full-length previous factor. Unless ``keep_first``, exclude such factors' sources too."""
    data, offsets = unpack_ragged(shard["data"])
    n_windows = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], n_windows)
    piece_ids = offsets_to_row_indices(sizes_to_offsets(n_windows))
    order, lcp = sort_suffixes(data, starts, length)

    # Indices 0 to n - 1 are the pieces' first occurrences, and the next n their last. Rank them by corpus position.
    occurrences = {
        name: np.concatenate(
            [shard[f"{column}.{name}"].to_numpy() for column in ("first", "last")]
        )
        for name in ("start", "text_hash", "doc_id")
    }
    ranks = np.argsort(np.lexsort(list(occurrences.values())))
    has_distinct_last = np.any(
        [
            values[: len(shard)] != values[len(shard) :]
            for values in occurrences.values()
        ],
        axis=0,
    )
    entries = np.repeat(np.arange(len(order)), 1 + has_distinct_last[piece_ids[order]])
    windows = order[entries]
    is_last = ~changes(entries)
    positions = (
        ranks[piece_ids[windows] + len(shard) * is_last] * len(data) + starts[windows]
    )

    factor_lengths, sources = longest_previous_factors(
        positions, np.where(is_last, length, lcp[entries]), length
    )
    is_retained = factor_lengths < length
    if not keep_first:
        is_retained[sources[factor_lengths >= length]] = False
    retained_windows = np.sort(windows[is_retained])
    run_offsets = np.flatnonzero(
        changes(retained_windows - np.arange(len(retained_windows)))
        | changes(piece_ids[retained_windows])
    )
    run_piece_ids = piece_ids[retained_windows[run_offsets]]
    run_starts = (
        occurrences["start"][run_piece_ids]
        + starts[retained_windows[run_offsets]]
        - offsets[run_piece_ids]
    )
    columns = {name: occurrences[name][run_piece_ids] for name in DOCUMENT_KEY}
    return pa.record_batch(
        columns
        | {
            "start": run_starts,
            "end": run_starts + np.diff(run_offsets, append=len(retained_windows)),
        }
    )


def _compute_removed_spans(
    candidates: DataFrame, retained_windows: DataFrame, length: int
) -> DataFrame:
    """Return each document's maximal byte spans covered by candidate windows that were not retained."""
    boundaries_df = union_by_name(
        project(
            candidates,
            *DOCUMENT_KEY,
            opens="start",
            closes=f"start + length(data) - {length - 1}",
        ).distinct(),
        project(retained_windows, *DOCUMENT_KEY, opens="end", closes="start"),
    )
    per_document_df = aggregate(
        boundaries_df,
        DOCUMENT_KEY,
        opens="sort_array(collect_list(opens))",
        closes="sort_array(collect_list(closes))",
    )
    removed_windows = F.filter(
        zip_with("opens", "closes", _build_span), lambda run: run["start"] < run["end"]
    )

    def merge_runs(runs: Column) -> Column:
        def has_gap(earlier: Column, later: Column) -> Column:
            return coalesce(earlier["end"] + length - 1 < later["start"], lit(True))

        first_runs = F.filter(runs, lambda run, i: has_gap(get(runs, i - 1), run))
        last_runs = F.filter(runs, lambda run, i: has_gap(run, get(runs, i + 1)))
        return zip_with(
            first_runs,
            last_runs,
            lambda first, last: span(first["start"], last["end"] + length - 1),
        )

    return per_document_df.select(
        *DOCUMENT_KEY, let(removed_windows, merge_runs).alias("removed_spans")
    )
