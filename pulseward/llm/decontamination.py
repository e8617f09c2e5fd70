"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and looks up the
benchmark's suffixes by binary search, extending each match one word at a time. A match is recorded at
the current depth whenever its suffix array range is about to shrink. Suffixes with the same range share
that work, so the cost of a repeated phrase is the sum of its benchmark and corpus occurrences rather
than their product. Words are compared exactly, not by hash, and the corpus is not shuffled as long as
the benchmark fits in one broadcast block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pulseward.llm.arrays import (
    to_list_array,
    to_struct_array,
    rebatch_by_bytes,
    changes,
    pack_ragged,
    concat_ranges,
    stable_argsort,
)
from pulseward.llm.frames import (
    DOCUMENT_KEY,
    checkpoint,
    document_key_columns,
    broadcast_model,
    clean_text_column,
    unique_column_name,
    with_struct_fields,
    join_document_results,
)
from pulseward.llm.words import NON_ALPHANUMERIC, split_lowercase_words
from pulseward.relational import union_by_name

_SEARCH_RESULT_SCHEMA = """n_words long, hits array<struct<start: long, length: long>>,
            matches array<struct<start: long, length: long, item_id: string, item_start: long>>"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find document spans that match at least ``window`` consecutive words of an item, or all of a shorter item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a run of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Adds these columns:

    * ``matches``: the longest exact match per matched item (the earliest on ties), with its ``start`` and
      ``length`` in document words, its ``item_id`` as a string, and its ``item_start``;
    * ``hits``: the ``start`` and ``length`` of possibly overlapping spans that cover all matches of all items;
    * ``n_words``, ``n_hit`` (the number of words covered by any hit), ``longest_match`` and ``contaminated``;
    * ``item_ids``: the distinct ids of the matched items, sorted as strings.

    Items with no words never match. Items with a null id count towards every column except ``item_ids``.
    The benchmark is broadcast in blocks of about ``block_bytes``, and the corpus is scanned once per block.
    """
    searched_df, result_col = _with_matches(
        docs, benchmark, window, shard_bytes, block_bytes
    )
    matches = col("matches")
    return (
        with_struct_fields(searched_df, col(result_col))
        .drop(result_col)
        .withColumns(
            {
                "n_hit": _count_covered_words(col("hits")),
                "longest_match": coalesce(array_max(matches["length"]), lit(0)),
                "contaminated": size(matches) > 0,
                "item_ids": sort_array(
                    array_distinct(array_compact(matches["item_id"]))
                ),
            }
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop documents in which :func:`find_overlaps` finds a match, leaving the other rows unchanged."""
    searched_df, result_col = _with_matches(
        docs, benchmark, window, shard_bytes, block_bytes
    )
    return searched_df.where(size(col(result_col)["matches"]) == 0).drop(result_col)


def summarize_leaked_items(overlaps: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_overlaps` into each item's longest match across shards and its match count.

    Ties on length are broken by the smallest ``doc_id``, then the earliest position.
    """
    best = F.min(
        struct(
            (-col("length")).alias("order"), "doc_id", "start", "item_start", "length"
        )
    ).alias("best")
    items = (
        overlaps.select("doc_id", inline("matches"))
        .groupBy("item_id")
        .agg(best, count("*").alias("n_matches"))
    )
    return items.select(
        "item_id",
        "best.length",
        "best.doc_id",
        "best.start",
        "best.item_start",
        "n_matches",
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a temporary struct column of word counts and sorted matches. Return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        clean_text_column().alias("text"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    result_col = unique_column_name(docs, "found")
    prior_col = unique_column_name(docs, "earlier")
    match_dfs = []
    block_dfs = [
        items.where(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == i)
        for i in range(n_blocks)
    ]
    for block_df in block_dfs[1:]:
        search_expr, block_bc = _build_search_udf(block_df, window, shard_bytes)
        matched_df = docs.select(
            *document_key_columns(), inline(array(search_expr))
        ).where(size("matches") > 0)
        match_dfs.append(checkpoint(matched_df, "overlaps"))
        block_bc.unpersist()
    searched_df = docs.withColumn(
        result_col, _build_search_udf(block_dfs[0], window, shard_bytes)[0]
    )
    if not match_dfs:
        return searched_df, result_col

    agg_exprs = {
        name: flatten(collect_set(name)).alias(name) for name in ("hits", "matches")
    }
    prior_df = (
        union_by_name(*match_dfs)
        .groupBy(*DOCUMENT_KEY)
        .agg(struct(*agg_exprs.values()).alias(prior_col))
    )
    merged = col(result_col)
    for name in agg_exprs:
        combined = concat(
            col(result_col)[name], coalesce(col(prior_col)[name], array())
        )
        merged = merged.withField(name, sort_array(combined))
    return (
        join_document_results(searched_df, prior_df)
        .withColumn(result_col, merged)
        .drop(prior_col),
        result_col,
    )


def _build_search_udf(
    items: DataFrame, window: int, shard_bytes: int
) -> tuple[Column, Broadcast]:
    block = items.toArrow()
    block_bc = broadcast_model(
        items.sparkSession,
        (block["item_id"].combine_chunks(), _encode_words(block["text"])),
    )

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, shard_bytes):
            yield _search_shard(_encode_words(texts), *block_bc.value, window)

    return arrow_udf(search, _SEARCH_RESULT_SCHEMA)(clean_text_column()), block_bc


def _count_covered_words(matches: Column) -> Column:
    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        n_covered = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(n_covered.alias("words"), end.alias("end"))

    return aggregate(
        matches,
        expr("named_struct('words', 0L, 'end', 0L)"),
        add_match,
        lambda acc: acc["words"],
    )


class _EncodedTexts(NamedTuple):
    """Texts concatenated into one sequence of word ids, with a unique sentinel id terminating each text."""

    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    n_words: np.ndarray


def _encode_words(texts: pa.Array | pa.ChunkedArray) -> _EncodedTexts:
    words = split_lowercase_words(texts, NON_ALPHANUMERIC)
    dict_array = pc.dictionary_encode(
        pack_ragged(words.data, np.append(words.starts, len(words.data)))
    )
    text_idx = np.arange(len(texts))
    symbols = np.insert(
        dict_array.indices.to_numpy(),
        words.offsets[1:],
        len(dict_array.dictionary) + text_idx,
    )
    return _EncodedTexts(
        dict_array.dictionary,
        symbols,
        words.offsets[:-1] + text_idx,
        np.diff(words.offsets),
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols. The last symbol must be unique.

    Uses prefix doubling, where each pass re-sorts only the suffixes that are still tied.
    """
    suffixes = stable_argsort(symbols)
    slots = np.arange(len(symbols))
    is_group_start = changes(symbols[suffixes])
    ranks = np.empty(len(symbols), np.int64)
    prefix_len = 1
    while prefix_len < depth and len(slots):
        ranks[suffixes[slots]] = np.maximum.accumulate(
            np.where(is_group_start, slots, 0)
        )
        slots = slots[~(is_group_start & np.roll(is_group_start, -1))]
        tied = suffixes[slots]
        keys = ranks[tied] * len(symbols) + ranks[tied + prefix_len]
        order = stable_argsort(keys)
        suffixes[slots], is_group_start, prefix_len = (
            tied[order],
            changes(keys[order]),
            2 * prefix_len,
        )
    return suffixes


def _search_shard(
    shard: _EncodedTexts, item_ids: pa.Array, items: _EncodedTexts, window: int
) -> pa.StructArray:
    # Map item words to the shard's word ids. Out-of-vocabulary words and sentinels become -1, which never matches.
    shard_word_ids = (
        pc.index_in(items.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
    )
    query_symbols = np.append(shard_word_ids, np.full(len(item_ids), -1))[items.symbols]
    min_lengths = np.clip(items.n_words, 1, window)
    n_suffixes = items.n_words - min_lengths + 1
    suffixes = build_suffix_array(shard.symbols, int(items.n_words.max(initial=0)) + 1)
    queries = concat_ranges(items.starts, n_suffixes), np.repeat(
        min_lengths, n_suffixes
    )

    max_lengths = np.zeros(len(suffixes), np.int64)
    candidates = [np.empty((3, 0), np.int64)]
    for depth, query_starts, low, high in _iter_matching_ranges(
        shard.symbols, suffixes, query_symbols, *queries
    ):
        # Ranges at the same depth are identical or disjoint. Keep only each document's first position per range.
        _, unique_idx, inverse_idx = np.unique(
            low, return_index=True, return_inverse=True
        )
        sizes = (high - low)[unique_idx]
        keys = (
            np.repeat(np.arange(len(sizes)), sizes) * len(suffixes)
            + suffixes[concat_ranges(low[unique_idx], sizes)]
        )
        range_idx, positions = np.divmod(np.sort(keys), len(suffixes))
        max_lengths[positions] = depth
        is_first = changes(range_idx) | changes(
            np.searchsorted(shard.starts, positions, "right")
        )
        range_offsets = np.searchsorted(range_idx[is_first], np.arange(len(sizes) + 1))
        counts = np.diff(range_offsets)[inverse_idx]
        positions = positions[is_first][
            concat_ranges(range_offsets[inverse_idx], counts)
        ]
        candidates.append(
            np.stack(
                [
                    positions,
                    np.repeat(query_starts, counts),
                    np.full_like(positions, depth),
                ]
            )
        )

    positions, query_starts, lengths = np.hstack(candidates)
    doc_idx = np.searchsorted(shard.starts, positions, "right") - 1
    item_idx = np.searchsorted(items.starts, query_starts, "right") - 1
    order = np.lexsort((query_starts, positions, -lengths, item_idx, doc_idx))
    best = order[changes(doc_idx[order]) | changes(item_idx[order])]
    rows = np.arange(len(shard.starts) + 1)
    matches = to_struct_array(
        start=positions[best] - shard.starts[doc_idx[best]],
        length=lengths[best],
        item_id=item_ids.take(item_idx[best]),
        item_start=query_starts[best] - items.starts[item_idx[best]],
    )
    hit_positions = np.flatnonzero(
        (max_lengths > 0) & (max_lengths >= np.roll(max_lengths, 1))
    )
    hit_doc_idx = np.searchsorted(shard.starts, hit_positions, "right") - 1
    hits = to_struct_array(
        start=hit_positions - shard.starts[hit_doc_idx],
        length=max_lengths[hit_positions],
    )
    return to_struct_array(
        n_words=shard.n_words,
        hits=to_list_array(hits, np.searchsorted(hit_doc_idx, rows)),
        matches=to_list_array(matches, np.searchsorted(doc_idx[best], rows)),
    )


def _iter_matching_ranges(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    query_symbols: np.ndarray,
    starts: np.ndarray,
    min_lengths: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(depth, starts, low, high)`` for the queries with a match ending at each depth, in increasing order.

    Each query is a suffix ``query_symbols[start:]``. Matches shorter than its entry in ``min_lengths`` are
    skipped. ``[low, high)`` is the suffix array range that matches the query for at least ``depth`` symbols.
    """

    def lower_bound(
        low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(pending := np.flatnonzero(low < high)):
            mid = (low[pending] + high[pending]) >> 1
            is_less = symbols[suffixes[mid] + depth] < targets[pending]
            low[pending[is_less]], high[pending[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        return low

    low, high, depth = np.zeros_like(starts), np.full_like(starts, len(suffixes)), 0
    while len(starts):
        targets = query_symbols[starts + depth]
        next_low = lower_bound(low, high, depth, targets)
        next_high = lower_bound(next_low, high, depth, targets + 1)
        if (
            is_match_end := (depth >= min_lengths) & (next_high - next_low < high - low)
        ).any():
            yield depth, starts[is_match_end], low[is_match_end], high[is_match_end]
        active = next_low < next_high
        starts, min_lengths, low, high, depth = (
            starts[active],
            min_lengths[active],
            next_low[active],
            next_high[active],
            depth + 1,
        )
