"""Decoding the byte streams of device connections into length-prefixed messages.

A connection is a series of frames: a 4-byte big-endian length, then that many bytes. A frame's offset
depends on the previous frame, so each connection is read sequentially, buffering one incomplete frame.
A connection too long for one task is first split at frame boundaries and then read in parallel.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulseward.functions.sql import struct
from pulseward.operators import messages
from pulseward.operators.timeline import (
    IS_FIRST_COLUMN,
    SLICE_COLUMN,
    Batch,
    Timeline,
    running_sum,
)
from pulseward.relational import aggregate, derive, project, union_by_name
from pulseward.sources.scratch import materialize, materialize_if_large

HEADER_BYTES = 4
MAX_FRAME_BYTES = 1_048_576
LINK_SCHEMA = "conn_id bigint, entry bigint, exit bigint, frames bigint"
# A block holds several maximum-size frames, so no frame spans an entire block.
_FRAMES_PER_BLOCK = 8


def decode_frames(
    chunks: DataFrame, max_frame_bytes: int = MAX_FRAME_BYTES
) -> DataFrame:
    """Return one row per complete frame, with the ``received_at`` of the chunk that holds its last byte.

    ``raw`` is the frame's bytes and ``payload`` their text, null unless they are valid UTF-8.
    A length above ``max_frame_bytes`` stops decoding for its connection.
    """
    frames_df = project(
        _decode_chunks(chunks, max_frame_bytes),
        "conn_id",
        "received_at",
        "frames_before",
        "posexplode(frames) AS (place, raw)",
    )
    return project(
        frames_df,
        "conn_id",
        frame_no="int(frames_before + place)",
        payload_bytes="length(raw)",
        payload="try_validate_utf8(string(raw))",
        received_at="received_at",
        raw="raw",
    )


def audit_connections(
    chunks: DataFrame, max_frame_bytes: int = MAX_FRAME_BYTES
) -> DataFrame:
    """Return one row per connection with its byte and frame counts, end state and login details."""
    totals_df = aggregate(
        _decode_chunks(chunks, max_frame_bytes),
        ["conn_id"],
        total_bytes="sum(chunk_bytes)",
        frame_count="sum(size(frames))",
        framed_bytes=f"sum(aggregate(frames, 0L, (total, frame) -> total + {HEADER_BYTES} + length(frame)))",
        oversize="bool_or(oversize)",
        payload="max(try_validate_utf8(string(get(frames, 0)))) FILTER (WHERE frames_before = 0)",
    )
    return project(
        messages.parse_headers(totals_df),
        "conn_id",
        "total_bytes",
        frames="frame_count",
        leftover_bytes="total_bytes - framed_bytes",
        end_state="CASE WHEN oversize THEN 'oversize' WHEN leftover_bytes > 0 THEN 'truncated' ELSE 'clean' END",
        logged_in="message.type <=> 'auth'",
        device_id="IF(logged_in, coalesce(message.deviceId, ''), NULL)",
        device_type="IF(logged_in, coalesce(message.deviceType, ''), NULL)",
        patient_id="IF(logged_in, coalesce(message.patientId, ''), NULL)",
    )


def filter_authenticated_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that follow a login. A connection whose first frame is not an auth message is rejected."""
    first_frames_df = messages.parse_headers(frames.where("frame_no = 0"))
    # Rejections are rare. Once they are materialized their size is known, and Spark broadcasts them if it is small.
    rejected_df = materialize_if_large(
        first_frames_df.where("NOT message.type <=> 'auth'").select("conn_id"),
        "refused",
    )
    return frames.where("frame_no > 0").join(rejected_df, "conn_id", "left_anti")


def _decode_chunks(chunks: DataFrame, max_frame_bytes: int) -> DataFrame:
    """Add to each chunk the ``frames`` that it completes and the count of earlier frames, ``frames_before``."""
    timeline = Timeline.of(chunks, ["conn_id"], ["chunk_no"], distinct=True)
    timeline = timeline.derive(chunk_bytes="bigint(length(chunk))", first_frame_no="0L")
    if timeline.is_sliced:
        timeline = _reslice_at_frame_boundaries(timeline, max_frame_bytes)
    output_ddl = "frames array<binary>, frames_before bigint, oversize boolean"
    return timeline.fold(
        partial(_decode_frame_batches, max_frame_bytes),
        ["first_frame_no", "chunk"],
        output_ddl,
    ).result()


def _decode_frame_batches(
    max_frame_bytes: int, batches: Iterator[Batch]
) -> Iterator[list[pa.Array]]:
    buffer, frame_no, oversize = bytearray(), 0, False
    for batch in batches:
        frames_per_chunk = []
        frames_before = []
        oversize_flags = []
        columns = (
            batch[name].to_pylist()
            for name in (IS_FIRST_COLUMN, "first_frame_no", "chunk")
        )
        for is_first, first_frame_no, chunk in zip(*columns):
            if is_first:
                buffer = bytearray()
                frame_no = first_frame_no
                oversize = False
            frames = []
            if not oversize:
                buffer += chunk
                oversize = _consume_frames(buffer, frames, max_frame_bytes)
            frames_per_chunk.append(frames)
            frames_before.append(frame_no)
            oversize_flags.append(oversize)
            frame_no += len(frames)
        yield [
            pa.array(frames_per_chunk, pa.list_(pa.binary())),
            pa.array(frames_before, pa.int64()),
            pa.array(oversize_flags, pa.bool_()),
        ]


def _consume_frames(
    buffer: bytearray, frames: list[bytes], max_frame_bytes: int
) -> bool:
    """Move the complete frames from ``buffer`` to ``frames``. Return True if the next length prefix is oversize."""
    while len(buffer) >= HEADER_BYTES:
        length = int.from_bytes(buffer[:HEADER_BYTES], "big")
        if length > max_frame_bytes:
            return True
        if len(buffer) < HEADER_BYTES + length:
            break
        frames.append(bytes(buffer[HEADER_BYTES : HEADER_BYTES + length]))
        del buffer[: HEADER_BYTES + length]
    return False


def _reslice_at_frame_boundaries(timeline: Timeline, max_frame_bytes: int) -> Timeline:
    """Reslice the hot connections so that every slice starts at a frame boundary with a known frame number.

    The bytes are divided into blocks of equal size. A slice runs from the first frame that starts
    in one block to the first that starts in the next.
    """
    block_size = _FRAMES_PER_BLOCK * (HEADER_BYTES + max_frame_bytes)
    with_offsets = (
        timeline.with_rows(timeline.hot_rows)
        .scan(stop=running_sum("chunk_bytes"))
        .derive(start="stop - chunk_bytes")
    )
    # A length prefix can straddle the end of a block, so the block also gets the chunks it may extend into.
    blocks_expr = f"sequence(greatest(start - {HEADER_BYTES - 1}, 0) div {block_size}, greatest(stop - 1, start) div {block_size})"
    block_chunks_df = materialize(
        derive(with_offsets.result(), block=f"explode({blocks_expr})"), "blocks"
    )

    joined_df = block_chunks_df.where(f"start < (block + 1) * {block_size}").join(
        _find_block_offsets(block_chunks_df, block_size, max_frame_bytes),
        ["conn_id", "block"],
        "left",
    )
    # An unreachable block comes after an oversize length prefix, and only supplies the rest of that prefix.
    split_points_df = derive(
        joined_df,
        reached="block = 0 OR entry IS NOT NULL",
        low=f"greatest(start, block * {block_size})",
        high=f"least(stop, (block + 1) * {block_size})",
        border=f"least(high, greatest(low, IF(reached, entry, block * {block_size} + {HEADER_BYTES - 1})))",
    )
    before_boundary = struct(
        **{SLICE_COLUMN: "int(block)"},
        chunk="substring(chunk, int(low - start) + 1, int(border - low))",
        chunk_bytes="border - low",
        first_frame_no="0L",
    )
    after_boundary = struct(
        **{SLICE_COLUMN: "int(block) + 1"},
        chunk="substring(chunk, int(border - start) + 1, IF(reached, int(high - border), 0))",
        chunk_bytes="high - border",
        first_frame_no="coalesce(frames_before, 0L)",
    )
    split_expr = f"inline(IF(border > low, array({before_boundary}, {after_boundary}), array({after_boundary})))"
    hot_df = project(
        split_points_df, "conn_id", "chunk_no", "block", "received_at", split_expr
    )
    return Timeline(
        union_by_name(timeline.rows.where(f"{SLICE_COLUMN} = 0"), hot_df),
        timeline.keys,
        ("chunk_no", "block"),
        is_sliced=True,
    )


def _find_block_offsets(
    block_chunks_df: DataFrame, block_size: int, max_frame_bytes: int
) -> DataFrame:
    """For each block after the first, return the offset of its first frame and the number of preceding frames."""

    def compute_links(block: pa.Table) -> pa.Table:
        return _compute_block_links(block, block_size, max_frame_bytes)

    grouped_by_block = block_chunks_df.select(
        "conn_id", "block", "start", "chunk"
    ).groupBy("conn_id", "block")
    return resolve_block_offsets(
        grouped_by_block.applyInArrow(compute_links, LINK_SCHEMA), block_size
    )


def resolve_block_offsets(links_df: DataFrame, block_size: int) -> DataFrame:
    """Traverse :func:`compute_frame_links` output from byte 0 to find each later block's ``entry`` and ``frames_before``."""
    links_df = materialize(links_df, "links")
    # Past byte 0, a link is reachable only if its entry is another link's exit, which leaves a handful per block.
    exits_df = project(links_df, "conn_id", entry="exit").distinct()
    reachable_df = union_by_name(
        links_df.where("entry = 0"),
        links_df.join(exits_df, ["conn_id", "entry"], "left_semi"),
    )
    timeline = Timeline(reachable_df, ("conn_id",), ("entry",))
    path_df = timeline.fold(
        _traverse_links, ["entry", "exit", "frames"], "frames_before bigint"
    ).result()
    return project(
        path_df.where("frames_before IS NOT NULL"),
        "conn_id",
        "frames_before",
        block=f"exit div {block_size}",
        entry="exit",
    )


def _compute_block_links(
    block: pa.Table, block_size: int, max_frame_bytes: int
) -> pa.Table:
    block = block.sort_by("start")
    block_start = block["block"][0].as_py() * block_size
    skip_bytes = block_start - block["start"][0].as_py()
    data = b"".join(block["chunk"].to_pylist())[
        skip_bytes : skip_bytes + block_size + HEADER_BYTES - 1
    ]
    return compute_frame_links(
        data, block["conn_id"][0].as_py(), block_start, block_size, max_frame_bytes
    )


def compute_frame_links(
    data: bytes, conn_id: int, block_start: int, block_size: int, max_frame_bytes: int
) -> pa.Table:
    """Map each candidate offset of a block's first frame to the offset where its chain of frames exits the block.

    ``data`` is the ``block_size`` bytes starting at ``block_start``, plus the next three.
    """
    lengths = np.ndarray(
        max(len(data) - HEADER_BYTES + 1, 0), ">u4", data, strides=(1,)
    )
    starts = np.flatnonzero(lengths <= max_frame_bytes)
    ends = starts + HEADER_BYTES + lengths[starts]

    # Link each candidate frame to its successor, then use pointer doubling to reach the last frame of each chain.
    next_idx = np.minimum(np.searchsorted(starts, ends), len(starts) - 1)
    has_next = starts[next_idx] == ends
    last_idx = np.where(has_next, next_idx, np.arange(len(starts)))
    hops = has_next.astype(np.int64)
    while (last_idx != last_idx[last_idx]).any():
        last_idx, hops = last_idx[last_idx], hops + hops[last_idx]

    is_valid = (starts < HEADER_BYTES + max_frame_bytes) & (
        ends[last_idx] >= block_size
    )
    return pa.table(
        {
            "conn_id": np.full(is_valid.sum(), conn_id, np.int64),
            "entry": block_start + starts[is_valid],
            "exit": block_start + ends[last_idx][is_valid],
            "frames": hops[is_valid] + 1,
        }
    )


def _traverse_links(batches: Iterator[Batch]) -> Iterator[list[pa.Array]]:
    """Traverse a connection's links from byte 0. Links on the path get the frame count at their exit; others get null."""
    offset = frames_seen = 0
    for batch in batches:
        counts = []
        columns = (
            batch[name].to_pylist()
            for name in (IS_FIRST_COLUMN, "entry", "exit", "frames")
        )
        for is_first, entry_offset, exit_offset, frame_count in zip(*columns):
            if is_first:
                offset = frames_seen = 0
            if entry_offset == offset:
                offset = exit_offset
                frames_seen = frames_seen + frame_count
                counts.append(frames_seen)
            else:
                counts.append(None)
        yield [pa.array(counts, pa.int64())]
