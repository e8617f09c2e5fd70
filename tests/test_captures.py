"""Tests comparing split reads of capture files with a sequential reference decoder. All data is synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pulseward import cli
from pulseward.plans import captures
from pulseward.queries.collector import capture_files_read
from pulseward.sources.outputs import SnapshotTable
from tests.awkward_tables import encode_frames
from tests.support import apply_settings, column, data_dir
from tests.test_wire import try_decode_utf8

pytestmark = pytest.mark.side_by_side


def decode_connections(connections, limit=1_048_576):
    rows = []
    for conn_id, data in connections.items():
        offset = frame_no = 0
        while offset < len(data):
            length = int.from_bytes(data[offset : offset + 4])
            if offset + 4 + length > len(data) or length > limit:
                status = (
                    "oversize"
                    if offset + 4 <= len(data) and length > limit
                    else "truncated"
                )
                rows.append((conn_id, frame_no, offset, status, None, None))
                break
            text = try_decode_utf8(data[offset + 4 : offset + 4 + length])
            rows.append(
                (
                    conn_id,
                    frame_no,
                    offset,
                    "invalid_utf8" if text is None else "ok",
                    length,
                    text,
                )
            )
            offset = offset + 4 + length
            frame_no = frame_no + 1
    return sorted(rows)


@pytest.mark.parametrize(
    ("tables", "part_bytes"), [("given", 4 << 20), ("given", 5000), ("awkward", 97)]
)
def test_exported_connections_round_trip(spark, awkward, tables, part_bytes):
    apply_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    dataset_dir = awkward if tables == "awkward" else data_dir("sf0.01")
    chunks_by_conn = defaultdict(dict)
    for row in pq.read_table(f"{dataset_dir}/tcp_chunks.parquet").to_pylist():
        chunks_by_conn[row["conn_id"]][row["chunk_no"]] = row["chunk"]
    expected = decode_connections(
        {
            conn_id: b"".join(map(chunks.get, sorted(chunks)))
            for conn_id, chunks in chunks_by_conn.items()
        }
    )
    assert (
        sorted(map(tuple, capture_files_read(spark, dataset_dir, part_bytes).collect()))
        == expected
    )


@pytest.mark.parametrize("part_bytes", [1, 7, 128])
def test_payload_bytes_are_not_mistaken_for_length_prefixes_at_any_split(
    spark, tmp_path, part_bytes
):
    rng, connections = random.Random(part_bytes), {}
    for conn_id in range(-2, 12):
        data = encode_frames(
            *(
                bytes(rng.choices(b"\0\0\0\0\1\5a\xff", k=rng.randrange(13)))
                for _ in range(60)
            )
        )
        variants = [data, data[:-1], data + b"\0\1", data[:300] + b"\xff" * 20 + data]
        variants += [bytes(512), b"", data + b"\0\0\0\r"]
        connections[conn_id] = variants[conn_id % 7]
        (tmp_path / f"{conn_id}.cap").write_bytes(connections[conn_id])
    expected = decode_connections(connections, limit=12)
    assert len({row[3] for row in expected}) == 4
    assert (
        sorted(
            row[:6]
            for row in captures.read_frames(
                spark, str(tmp_path), part_bytes, 12
            ).collect()
        )
        == expected
    )


def test_file_larger_than_2_gib_is_split_into_byte_ranges(spark, tmp_path):
    with open(tmp_path / "ward 7%.bin", "wb") as file:
        file.write(encode_frames(b"first"))
        file.truncate(2**31 + 10)
    parts_df, num_tasks = captures.list_parts(spark, str(tmp_path), 16 << 20)
    last_part = parts_df.orderBy("block").tail(1)[0].asDict(recursive=True)
    assert num_tasks == 129 and captures.read_range(
        last_part["files"], 2**31, 2**32
    ) == bytes(10)


def test_raw_capture_file_is_read_in_parallel_and_decoded_by_cli(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "bed 3.bin").write_bytes(
        encode_frames(*[b"x" * 1_048_576] * 6, b"last") + b"\0\x10\0\x01"
    )
    frames_df = captures.read_frames(spark, f"{tmp_path}/in", 700_000)
    assert len(set(column(frames_df, "spark_partition_id()"))) > 2
    cli.main(
        [
            "decode-captures",
            "--captures",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    decoded_df = SnapshotTable(spark, f"{tmp_path}/out").read()
    assert column(decoded_df, "payload_bytes", by="frame_no") == [1_048_576] * 6 + [
        4,
        None,
    ]
