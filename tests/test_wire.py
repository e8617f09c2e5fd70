"""Tests frame decoding against a reference decoder that reads each connection's full byte stream sequentially."""

import json
import random
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseward.operators import wire
from pulseward.queries import REPORT_TIME, collector
from pulseward.queries.collector_sql import VALIDATED_FRAMES
from pulseward.sources.captures import read_capture_files
from pulseward.sources.tables import read_table
from tests import awkward_tables
from tests.support import (
    TINY_SLICE_SETTINGS,
    assert_same_rows,
    column,
    data_dir,
    run_sql,
    settings,
)

pytestmark = pytest.mark.side_by_side


def try_decode_utf8(raw):
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None


def parse_auth_message(payload):
    try:
        message = json.loads(payload or "")
    except ValueError:
        return None
    return (
        message if isinstance(message, dict) and message.get("type") == "auth" else None
    )


def expected_frames_and_audit(source_dir, max_frame_bytes=1_048_576):
    """Decode the directory's TCP chunks in plain Python and return the expected frames and connection audit rows."""
    connections = defaultdict(dict)
    for row in pq.read_table(f"{source_dir}/tcp_chunks.parquet").to_pylist():
        connections[row["conn_id"]][row["chunk_no"]] = row
    all_frames, audits = [], []
    for conn_id, chunks_by_no in connections.items():
        chunks = [chunks_by_no[chunk_no] for chunk_no in sorted(chunks_by_no)]
        data = b"".join(chunk["chunk"] for chunk in chunks)
        arrival_times = [
            chunk["received_at"] for chunk in chunks for _ in chunk["chunk"]
        ]
        frames, offset, end_state = [], 0, "clean"
        while offset < len(data):
            length = int.from_bytes(data[offset : offset + 4])
            if offset + 4 + length > len(data) or length > max_frame_bytes:
                end_state = (
                    "oversize"
                    if offset + 4 <= len(data) and length > max_frame_bytes
                    else "truncated"
                )
                break
            offset += 4 + length
            frames.append(
                {"conn_id": conn_id, "frame_no": len(frames), "payload_bytes": length}
                | {
                    "payload": try_decode_utf8(data[offset - length : offset]),
                    "received_at": arrival_times[offset - 1],
                }
            )
        auth_message = parse_auth_message(frames[0]["payload"]) if frames else None
        auth_fields = {
            "device_id": "deviceId",
            "device_type": "deviceType",
            "patient_id": "patientId",
        }
        audits.append(
            {
                "conn_id": conn_id,
                "total_bytes": len(data),
                "frames": len(frames),
                "leftover_bytes": len(data) - offset,
            }
            | {"end_state": end_state, "logged_in": bool(auth_message)}
            | {
                col_name: auth_message and str(auth_message.get(json_key) or "")
                for col_name, json_key in auth_fields.items()
            }
        )
        all_frames += frames
    return all_frames, audits


@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_frames_audits_and_routing_match_reference(spark, awkward, tmp_path, tables):
    source_dir = awkward if tables == "awkward" else data_dir("sf0.01")
    frames, audits = expected_frames_and_audit(source_dir)
    assert_same_rows(
        collector.frame_decode(spark, source_dir), pa.Table.from_pylist(frames)
    )
    assert_same_rows(
        collector.connection_audit(spark, source_dir), pa.Table.from_pylist(audits)
    )

    authenticated_conn_ids = {
        audit["conn_id"] for audit in audits if audit["logged_in"]
    }
    messages = [
        frame | {"frame_id": frame_id}
        for frame_id, frame in enumerate(frames)
        if frame["conn_id"] in authenticated_conn_ids
    ]
    routing_sql = f"""
        SELECT conn_id, row_number() OVER (PARTITION BY conn_id ORDER BY frame_id) - 1 AS frame_no, received_at,
            coalesce(patient_id, 'unknown') AS msg_key, outcome,
            CASE WHEN outcome IN ('passed', 'warning') THEN 'standardized.vitals' ELSE 'dead.letter.queue' END AS topic,
            CASE WHEN verdict = 'ok' THEN len(items) END AS observation_count
        FROM ({VALIDATED_FRAMES}) QUALIFY frame_no > 0"""
    expected = run_sql(
        routing_sql, awkward_tables.write(tmp_path, {"device_frames": messages})
    )
    assert_same_rows(collector.collector_capture_job(spark, source_dir), expected)


@pytest.mark.parametrize("chunk_bytes", [3, 200])
def test_long_connections_are_decoded_in_parallel_blocks(spark, tmp_path, chunk_bytes):
    """The payloads resemble length prefixes, so the decoder must reject many false frame boundaries."""
    rng = random.Random(chunk_bytes)
    max_frame_bytes = 12
    chunks = []
    for conn_id in range(20):
        payloads = [
            bytes(rng.choices(b"\0\0\0\0\1\5a", k=rng.randrange(max_frame_bytes + 1)))
            for _ in range(200)
        ]
        data = awkward_tables.encode_frames(*payloads)
        # 31 empty or tiny frames fill almost all of the first block, so the next length prefix can span the boundary.
        cross_boundary_data = (
            awkward_tables.encode_frames(b"a" * (conn_id % 4), *[b""] * 30)
            + b"\0\0\0\x7f"
            + data
        )
        data = [
            data,
            data[:-5],
            data[:1000] + b"\xff" * 40 + data[1000:],
            cross_boundary_data,
            bytes(2048),
        ][conn_id % 5]
        split_offsets = sorted(
            [
                0,
                128,
                len(data),
                *rng.choices(range(len(data) + 1), k=len(data) // chunk_bytes),
            ]
        )
        chunks += [
            {"conn_id": conn_id, "chunk_no": chunk_no, "chunk": data[start:stop]}
            | {"received_at": REPORT_TIME + timedelta(seconds=chunk_no)}
            for chunk_no, (start, stop) in enumerate(
                zip(split_offsets, split_offsets[1:])
            )
        ]
    source_dir = awkward_tables.write(tmp_path, {"tcp_chunks": chunks + chunks[::7]})
    frames, audits = expected_frames_and_audit(source_dir, max_frame_bytes)
    assert {audit["end_state"] for audit in audits} == {
        "clean",
        "truncated",
        "oversize",
    }
    with settings(spark, TINY_SLICE_SETTINGS):
        chunks_df = read_table(spark, source_dir, "tcp_chunks")
        assert_same_rows(
            wire.decode_frames(chunks_df, max_frame_bytes).drop("raw"),
            pa.Table.from_pylist(frames),
        )
        assert_same_rows(
            wire.audit_connections(chunks_df, max_frame_bytes),
            pa.Table.from_pylist(audits),
        )


def test_max_frame_size_is_one_mebibyte(spark):
    rows = [
        (size, 0, REPORT_TIME, awkward_tables.encode_frames(b"x" * size))
        for size in (1_048_576, 1_048_577)
    ]
    chunks_df = spark.createDataFrame(
        rows, "conn_id long, chunk_no int, received_at timestamp, chunk binary"
    )
    end_states = {
        row.conn_id: row.end_state
        for row in wire.audit_connections(chunks_df).collect()
    }
    assert end_states == {1_048_576: "clean", 1_048_577: "oversize"}


def test_capture_files_are_decoded_like_chunks(spark, tmp_path):
    (tmp_path / "connection.bin").write_bytes(
        awkward_tables.encode_frames(b"first", b"", "zweité".encode())
    )
    frames_df = wire.decode_frames(
        read_capture_files(spark, str(tmp_path), chunk_bytes=3)
    )
    assert column(frames_df, "payload", by="frame_no") == ["first", "", "zweité"]
