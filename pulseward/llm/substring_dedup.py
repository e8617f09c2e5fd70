"""Remove passages that also occur in an earlier document, using level-wise window doubling.

A window of words can be repeated only if all shorter windows inside it are. The search therefore starts
with short windows over the whole corpus, keeps the passages made of repeated windows, and searches only
those passages with twice the window length, until no candidates remain. One step is shortened so that
a level runs at exactly the window length used for removal.

Each level is one request/response shuffle of hashes. Passages are partitioned into blocks of bounded size.
A block sends one lookup per distinct window to the bucket selected by the window's hash, and the bucket
responds with the windows that also occur in other blocks. This limits skew: a passage shared by a third
of the corpus costs its bucket one entry per block, and no positions are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from pulseward.llm.arrays import (
    to_list_array,
    to_struct_array,
    slice_by_bytes,
    changes,
    combine_hashes,
    sizes_to_offsets,
    pack_ragged,
    concat_ranges,
    offsets_to_row_indices,
    stable_argsort,
    unpack_ragged,
)
from pulseward.llm.frames import (
    DOCUMENT_KEY,
    checkpoint,
    document_key_columns,
    clean_text_column,
    with_struct_fields,
    join_document_results,
)
from pulseward.llm.words import remove_word_ranges, hash_words, split_words
from pulseward.relational import union_by_name

# A contiguous range of a document's words. The text is non-null only if the next level must search it.
_PASSAGE_SCHEMA = "doc_id long, text_hash long, first_word long, n_words long, copied boolean, text string"
_LOOKUP_REQUEST_SCHEMA = (
    "bucket long, block long, first_entry long, hashes binary, lowest_ids binary"
)
_LOOKUP_RESPONSE_SCHEMA = "block long, first_entry long, verdicts binary"
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_words array<struct<start: long, end: long>>"

# Lookup status of a window: in no other block, in another block, or in another block with a smaller doc_id.
_UNIQUE, _SHARED, _PRECEDED = range(3)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    *,
    first_length: int = 4,
    max_length: int | None = None,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Runs are matched against the original input,
    so the first document keeps a passage, and repeats within one document are retained. Replaces ``text``,
    preserving the whitespace on both sides of each removed range, and adds

    * ``n_words``, ``n_removed`` and ``removed_words``, the removed ranges of word indices;
    * ``longest_repeat``: the largest of ``window``, twice that and so on, for which the document
      shares a run with any other, or 0. It distinguishes boilerplate from large-scale copies. If it is
      not needed, ``max_length=window`` skips the longer levels.

    Rows with the same id are not deduplicated against each other, and rows with a null id are not matched.
    Runs are compared by 64-bit hash within buckets of about a million, so the false positive rate is about
    one in 10^13 regardless of corpus size. A task holds about ``block_bytes`` of text, or one longer document.
    """
    if window < 1 or first_length < 1:
        raise ValueError("windows must have at least one word")
    passages = docs.where(col("doc_id").isNotNull()).select(
        *document_key_columns(),
        lit(0).cast("long").alias("first_word"),
        clean_text_column().alias("text"),
    )
    length = min(first_length, window)
    total_bytes = _count_text_bytes(passages)
    level_results = []
    while True:
        next_length = min(2 * length, window) if length < window else 2 * length
        n_blocks = max(
            math.ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        level_df = checkpoint(
            _find_shared_passages(passages, n_blocks, length, next_length, window),
            f"repeats-{length}",
        )
        level_results.append(level_df.drop("text").withColumn("length", lit(length)))
        passages = level_df.where(col("text").isNotNull()).select(passages.columns)
        length = next_length
        total_bytes = _count_text_bytes(passages)
        if not total_bytes or (
            max_length is not None and length > max(max_length, window)
        ):
            break

    copied_range = struct(
        col("first_word").alias("start"), expr("first_word + n_words").alias("end")
    )
    per_document_df = (
        union_by_name(*level_results)
        .where(col("length") >= window)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(when(col("copied"), copied_range)).alias("removed_words"),
            F.max("length").alias("longest_repeat"),
        )
    )
    annotated_df = join_document_results(docs, per_document_df).withColumn(
        "longest_repeat", coalesce("longest_repeat", lit(0))
    )
    return with_struct_fields(
        annotated_df,
        arrow_udf(_remove_ranges_in_batches, _REMOVAL_RESULT_SCHEMA)(
            clean_text_column(), "removed_words"
        ),
    )


def _count_text_bytes(passages: DataFrame) -> int:
    return passages.agg(F.sum(octet_length("text"))).first()[0] or 0


def _find_shared_passages(
    passages: DataFrame, n_blocks: int, length: int, next_length: int, window: int
) -> DataFrame:
    """Return the ranges of ``passages`` in which every window of ``length`` words also occurs in another document."""
    # Below the removal length, a false positive only keeps an extra candidate, so a 32-bit hash is enough.
    hash_type = np.uint32 if length < window else np.uint64
    is_removal_level = length == window

    def build_requests(block: pa.Table) -> pa.Table:
        return _WindowIndex(block, length).announce(
            n_blocks, hash_type, is_removal_level
        )

    def resolve_requests(bucket: pa.Table) -> pa.Table:
        return _resolve_bucket_lookups(bucket, hash_type, is_removal_level)

    def select_passages(block: pa.Table, responses: pa.Table) -> pa.Table:
        index = _WindowIndex(block, length)
        shared_starts, copied_starts = index.judge(responses)
        shared_passages = index.stretches(
            shared_starts, window, text_from=max(window, next_length)
        )
        return (
            pa.concat_tables(
                [
                    shared_passages,
                    index.stretches(copied_starts, window, text_from=None),
                ]
            )
            if is_removal_level
            else shared_passages
        )

    # Partition by doc_id: passages of one document in different blocks would match as if from different documents.
    block_id = pmod(xxhash64("doc_id"), lit(n_blocks))
    by_block = passages.withColumn("block", block_id).groupBy("block")
    responses = (
        by_block.applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(resolve_requests, _LOOKUP_RESPONSE_SCHEMA)
    )
    return by_block.cogroup(responses.groupBy("block")).applyInArrow(
        select_passages, _PASSAGE_SCHEMA
    )


class _WindowIndex:
    """Index of a block's windows of one length, sorted by hash. Each distinct window is an *entry*.

    Entry order is independent of row order, so lookup responses can refer to entries by position.
    """

    def __init__(self, block: pa.Table, length: int):
        self.block, self.length = block, length
        self.words = split_words(block["text"])
        window_counts = np.maximum(np.diff(self.words.offsets) - length + 1, 0)
        starts = concat_ranges(self.words.offsets[:-1], window_counts)

        hashes, hashed_words = hash_words(self.words), 1
        while 2 * hashed_words < length:
            hashes = combine_hashes(hashes[:-hashed_words], hashes[hashed_words:])
            hashed_words = 2 * hashed_words
        self.heads = hashes
        self.tails = hashes[length - hashed_words :]
        routing_hashes = combine_hashes(self.heads[starts], self.tails[starts])

        order = stable_argsort(routing_hashes)
        routing_hashes = routing_hashes[order]
        self.starts = starts[order]
        self.doc_ids = np.repeat(block["doc_id"].to_numpy(), window_counts)[order]
        self.entries = np.flatnonzero(changes(routing_hashes))
        self.routes = routing_hashes[self.entries]

    def announce(self, n_buckets: int, hash_type: type, with_ids: bool) -> pa.Table:
        """Build one lookup request per bucket, with each entry's secondary hash and, optionally, its minimum doc_id."""
        bucket_ids = (
            (self.routes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        ).view(np.int64)
        first_entry = np.flatnonzero(changes(bucket_ids))
        offsets = np.append(first_entry, len(bucket_ids))
        starts = self.starts[self.entries]
        min_doc_ids = (
            np.minimum.reduceat(self.doc_ids, self.entries)
            if with_ids
            else np.empty(0, np.int64)
        )
        return pa.table(
            {
                "bucket": bucket_ids[first_entry],
                "block": pa.repeat(self.block["block"][0], len(first_entry)),
                "first_entry": first_entry,
                "hashes": pack_ragged(
                    combine_hashes(~self.tails[starts], self.heads[starts]).astype(
                        hash_type
                    ),
                    offsets,
                ),
                "lowest_ids": pack_ragged(
                    min_doc_ids, offsets if with_ids else np.zeros_like(offsets)
                ),
            }
        )

    def judge(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of the windows found in any other document, and of those found in an earlier one."""
        values, offsets = unpack_ragged(responses["verdicts"])
        statuses = np.full(len(self.entries), _UNIQUE, np.uint8)
        statuses[
            concat_ranges(responses["first_entry"].to_numpy(), np.diff(offsets))
        ] = values
        entry_sizes = np.diff(self.entries, append=len(self.starts))
        is_later_copy = self.doc_ids > np.repeat(
            np.minimum.reduceat(self.doc_ids, self.entries), entry_sizes
        )
        is_shared = np.logical_or.reduceat(is_later_copy, self.entries) | (
            statuses != _UNIQUE
        )
        return (
            self.starts[np.repeat(is_shared, entry_sizes)],
            self.starts[is_later_copy | np.repeat(statuses == _PRECEDED, entry_sizes)],
        )

    def stretches(
        self, starts: np.ndarray, min_words: int, text_from: int | None
    ) -> pa.Table:
        """Merge consecutive windows at ``starts`` into passages, keeping those of at least ``min_words``.

        Passages of ``text_from`` words or more include their text. If ``text_from`` is None, all are marked as copied.
        """
        starts = np.sort(starts)
        rows = np.searchsorted(self.words.offsets, starts, "right") - 1
        run_offsets = np.flatnonzero(
            changes(starts - np.arange(len(starts))) | changes(rows)
        )
        n_words = np.diff(run_offsets, append=len(starts)) + self.length - 1
        run_offsets = run_offsets[n_words >= min_words]
        n_words = n_words[n_words >= min_words]
        starts, rows = starts[run_offsets], rows[run_offsets]

        data = self.words.data.tobytes()
        byte_ranges = zip(
            self.words.starts[starts].tolist(),
            self.words.ends[starts + n_words - 1].tolist(),
        )
        text_mask = (n_words >= (text_from or np.inf)).tolist()
        texts = [
            data[start:end] if needs_text else None
            for (start, end), needs_text in zip(byte_ranges, text_mask)
        ]
        return pa.table(
            {
                **{name: self.block[name].take(rows) for name in DOCUMENT_KEY},
                "first_word": self.block["first_word"].to_numpy()[rows]
                + starts
                - self.words.offsets[rows],
                "n_words": n_words,
                "copied": np.full(len(rows), text_from is None),
                "text": pa.array(texts, pa.string()),
            }
        )


def _resolve_bucket_lookups(
    bucket: pa.Table, hash_type: type, with_ids: bool
) -> pa.Table:
    """Return the lookup status of each entry in a bucket, omitting blocks whose entries are all unique."""
    hashes, offsets = unpack_ragged(bucket["hashes"], hash_type)
    order = stable_argsort(hashes)
    group_starts = np.flatnonzero(changes(hashes[order]))
    group_sizes = np.diff(group_starts, append=len(order))
    statuses = np.full(len(order), _UNIQUE, np.uint8)
    statuses[order[np.repeat(group_sizes > 1, group_sizes)]] = _SHARED
    if with_ids:
        doc_ids = unpack_ragged(bucket["lowest_ids"], np.int64)[0][order]
        statuses[
            order[
                doc_ids
                > np.repeat(np.minimum.reduceat(doc_ids, group_starts), group_sizes)
            ]
        ] = _PRECEDED
    responses = bucket.select(["block", "first_entry"]).append_column(
        "verdicts", pack_ragged(statuses, offsets)
    )
    return responses.filter(np.maximum.reduceat(statuses, offsets[:-1]) != _UNIQUE)


def _remove_ranges_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, copied_ranges in batches:
        for row_slice in slice_by_bytes(texts, 1 << 20):
            yield _remove_copied_ranges(texts[row_slice], copied_ranges[row_slice])


def _remove_copied_ranges(
    texts: pa.Array, copied_ranges: pa.ListArray
) -> pa.StructArray:
    """Merge each text's copied word ranges, which may overlap, and remove them."""
    words = split_words(texts)
    flat_ranges = copied_ranges.flatten()
    rows = offsets_to_row_indices(
        sizes_to_offsets(copied_ranges.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        flat_ranges.field(name).to_numpy() + words.offsets[rows]
        for name in ("start", "end")
    )
    result = remove_word_ranges(texts, words, starts, ends)
    return to_struct_array(
        text=result.texts,
        n_words=np.diff(words.offsets),
        n_removed=result.n_removed,
        removed_words=to_list_array(
            to_struct_array(start=result.starts, end=result.ends), result.offsets
        ),
    )
