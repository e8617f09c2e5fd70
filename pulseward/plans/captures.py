"""Write capture files and decode them into messages, splitting each file across multiple tasks.

Frames are length-prefixed, so a frame's offset depends on the previous frame. For each part of a large
file, a first pass maps every candidate entry offset to its exit offset. Following these short lists of
links from byte 0 resolves each part's actual entry offset, and a second pass decodes the parts from
there. Both passes read byte ranges directly from the files, so payloads are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from pulseward import schemas
from pulseward.operators.wire import (
    HEADER_BYTES,
    LINK_SCHEMA,
    MAX_FRAME_BYTES,
    resolve_block_offsets,
    compute_frame_links,
)
from pulseward.plans.runs import resolve_run_number
from pulseward.relational import derive, project
from pulseward.sources.captures import (
    PART_BYTES,
    list_parts,
    read_range,
    write_capture_files,
)
from pulseward.sources.outputs import SnapshotTable
from pulseward.sources.scratch import scratch_scope
from pulseward.sources.tables import read_parquet

_FRAME_SCHEMA = pa.schema(
    {
        "conn_id": pa.int64(),
        "frame_no": pa.int64(),
        "byte_offset": pa.int64(),
        "broken": pa.string(),
        "raw": pa.binary(),
        "source": pa.string(),
    }
)


def export_captures(spark: SparkSession, chunks: str, output: str) -> str:
    """Write each connection's bytes as raw capture files and return their directory."""
    table = SnapshotTable(spark, output)
    run = resolve_run_number(spark, output, [chunks])
    if run not in table.batches():
        write_capture_files(
            read_parquet(spark, chunks, schemas.TCP_CHUNKS), table.batch_path(run)
        )
    return table.batch_path(run)


def decode_captures(
    spark: SparkSession, captures: str, output: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Decode a directory of capture files, write the messages and framing errors, and return the written rows."""
    run = resolve_run_number(spark, output, [captures])
    with scratch_scope():
        return SnapshotTable(spark, output).publish(
            read_frames(spark, captures, part_bytes), run
        )


def read_frames(
    spark: SparkSession,
    captures: str,
    part_bytes: int = PART_BYTES,
    max_frame_bytes: int = MAX_FRAME_BYTES,
) -> DataFrame:
    """Return one row per frame in a capture directory, plus one for a connection's undecodable trailing bytes.

    ``read_state`` is ``ok`` or ``invalid_utf8`` for a frame, and ``oversize`` or ``truncated`` for trailing
    bytes. ``source`` is the connection's first file. A task holds one part in memory at a time, plus the
    frame that crosses its end boundary.
    """
    parts, num_tasks = list_parts(
        spark, captures, part_bytes, reach=HEADER_BYTES + max_frame_bytes
    )
    non_final_parts = parts.where(
        f"(block + 1) * {part_bytes} < total_bytes"
    ).repartition(num_tasks, "conn_id", "block")
    links = non_final_parts.mapInArrow(
        partial(_compute_part_links, part_bytes, max_frame_bytes), LINK_SCHEMA
    )
    parts_with_offsets = parts.join(
        resolve_block_offsets(links, part_bytes), ["conn_id", "block"], "left"
    )
    parts_with_offsets = derive(
        parts_with_offsets,
        entry="IF(block = 0, 0, entry)",
        frames_before="coalesce(frames_before, 0)",
    )
    readable_parts = parts_with_offsets.where("entry < total_bytes").repartition(
        num_tasks, "conn_id", "block", "entry"
    )
    frames = readable_parts.mapInArrow(
        partial(_decode_parts, part_bytes, max_frame_bytes),
        from_arrow_schema(_FRAME_SCHEMA),
    )
    return project(
        derive(frames, payload="try_validate_utf8(string(raw))"),
        "conn_id",
        "frame_no",
        "byte_offset",
        "coalesce(broken, IF(payload IS NULL, 'invalid_utf8', 'ok')) AS read_state",
        "length(raw) AS payload_bytes",
        "payload",
        "source",
    )


def _compute_part_links(
    size: int, max_frame_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist()):
        part_start = part["block"] * size
        data = read_range(
            part["files"], part_start, part_start + size + HEADER_BYTES - 1
        )
        yield from compute_frame_links(
            data, part["conn_id"], part_start, size, max_frame_bytes
        ).to_batches()


def _decode_parts(
    size: int, max_frame_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist()):
        offsets, errors, payloads = zip(
            *_iter_part_frames(part, (part["block"] + 1) * size, max_frame_bytes)
        )
        frame_numbers = part["frames_before"] + np.arange(len(offsets))
        conn_ids, sources = (
            pa.repeat(part[name], len(offsets)) for name in ("conn_id", "source")
        )
        yield pa.record_batch(
            [conn_ids, frame_numbers, offsets, errors, payloads, sources], _FRAME_SCHEMA
        )


def _iter_part_frames(
    part: dict, part_end: int, max_frame_bytes: int
) -> Iterator[tuple[int, str | None, bytes | None]]:
    """Yield ``(offset, error, payload)`` for each frame that starts in a part, stopping at the first framing error."""
    entry_offset = offset = part["entry"]
    data = read_range(part["files"], entry_offset, part_end + HEADER_BYTES - 1)
    while offset < min(part_end, part["total_bytes"]):
        header = data[offset - entry_offset : offset - entry_offset + HEADER_BYTES]
        length = int.from_bytes(header, "big") if len(header) == HEADER_BYTES else 0
        frame_end = offset + HEADER_BYTES + length
        if length > max_frame_bytes or frame_end > part["total_bytes"]:
            yield offset, "oversize" if length > max_frame_bytes else "truncated", None
            return
        payload = data[frame_end - length - entry_offset : frame_end - entry_offset]
        if len(payload) < length:
            payload += read_range(
                part["files"], frame_end - length + len(payload), frame_end
            )
        yield offset, None, payload
        offset = frame_end
