"""Read and write capture files: raw connection bytes with no metadata, splittable at any byte offset.

A connection is stored as ``<conn_id>.cap``, or as multiple ``<conn_id>.<n>.cap`` files ordered by ``n``.
Any other file is treated as a separate connection whose ID is a hash of its path. Spark lists the
files and tasks read their byte ranges through PyArrow, so both must support the file system.
"""

import math
import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.relational import aggregate, derive, project
from pulseward.sources.folders import Folder
from pulseward.sources.outputs import draft_for
from pulseward.sources.scratch import materialize

PART_BYTES = 16 << 20

_FILE_NAME_PATTERN = r"r'\A(-?[0-9]{1,19})(?:\.(-?[0-9]{1,18}))?\.cap\z'"


def list_parts(
    spark: SparkSession, input_dir: str, part_bytes: int, reach: int = 0
) -> tuple[DataFrame, int]:
    """Return one row per ``part_bytes`` split of each connection, and the number of read tasks to use.

    Each row has the split index (``block``), the connection's ``total_bytes``, and the ``files`` covering
    the split plus ``reach`` bytes of lookahead. Only file metadata is read.
    """
    if part_bytes < 1:
        raise ValueError("a part must have at least one byte")
    files_df = project(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
        .where("length > 0"),
        "length",
        "modificationTime",
        "_metadata.file_path AS uri",
        conn_id=f"coalesce(try_cast(regexp_extract(_metadata.file_name, {_FILE_NAME_PATTERN}, 1) AS bigint), xxhash64(path))",
        file_no=f"try_cast(regexp_extract(_metadata.file_name, {_FILE_NAME_PATTERN}, 2) AS bigint)",
    )
    connections_df = aggregate(
        derive(
            files_df,
            stop="sum(length) OVER (PARTITION BY conn_id ORDER BY file_no, uri)",
        ),
        ["conn_id"],
        total_bytes="max(stop)",
        received_at="max(modificationTime)",
        all_files="sort_array(collect_list(struct(stop - length AS start, stop, uri)))",
    )
    connections_df = materialize(connections_df, "captures")
    overlap_condition = f"file.stop > block * {part_bytes} AND file.start < (block + 1) * {part_bytes} + {reach}"
    parts_df = project(
        derive(
            connections_df,
            block=f"explode(sequence(0L, (total_bytes - 1) div {part_bytes}))",
        ),
        "conn_id",
        "block",
        "total_bytes",
        "received_at",
        "all_files[0].uri AS source",
        files=f"filter(all_files, file -> {overlap_condition})",
    )
    input_bytes = connections_df.selectExpr("sum(total_bytes)").first()[0] or 0
    return parts_df, max(
        math.ceil(input_bytes / max(part_bytes, PART_BYTES)),
        spark.sparkContext.defaultParallelism,
    )


def read_range(files: list[dict], start: int, stop: int) -> bytes:
    """Read a connection's byte range ``[start, stop)``, clipped to the range covered by ``files``."""
    segments = []
    for file in files:
        read_start = max(start, file["start"])
        read_stop = min(stop, file["stop"])
        if read_start < read_stop:
            fs, path = _resolve_filesystem(file["uri"])
            with fs.open_input_file(path) as stream:
                segments.append(
                    stream.read_at(read_stop - read_start, read_start - file["start"])
                )
    return b"".join(segments)


def read_capture_files(
    spark: SparkSession, input_dir: str, chunk_bytes: int = 65_536
) -> DataFrame:
    """Read capture files as ``schemas.TCP_CHUNKS``, with each connection's latest file mtime as ``received_at``."""
    chunks_per_part = max(PART_BYTES // chunk_bytes, 1)

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, part in enumerate(batch.select(["block", "files"]).to_pylist()):
                first_chunk = part["block"] * chunks_per_part
                data = read_range(
                    part["files"],
                    first_chunk * chunk_bytes,
                    (first_chunk + chunks_per_part) * chunk_bytes,
                )
                chunks = [
                    data[offset : offset + chunk_bytes]
                    for offset in range(0, len(data), chunk_bytes)
                ]
                chunk_numbers = pa.array(
                    range(first_chunk, first_chunk + len(chunks)), pa.int32()
                )
                conn_id, received_at = (
                    pa.repeat(batch[name][i], len(chunks))
                    for name in ("conn_id", "received_at")
                )
                yield pa.record_batch(
                    {
                        "conn_id": conn_id,
                        "chunk_no": chunk_numbers,
                        "received_at": received_at,
                        "chunk": chunks,
                    }
                )

    parts_df, num_tasks = list_parts(spark, input_dir, chunks_per_part * chunk_bytes)
    return parts_df.repartition(num_tasks, "conn_id", "block").mapInArrow(
        read_chunks, schemas.TCP_CHUNKS
    )


def write_capture_files(chunks_df: DataFrame, output_dir: str) -> None:
    """Deduplicate chunks and write each connection's bytes to a new directory.

    A connection that spans multiple partitions is written as consecutive files, one per task.
    """
    spark = chunks_df.sparkSession
    key_columns = ["conn_id", "chunk_no"]
    sorted_df = (
        chunks_df.select(*key_columns, "chunk")
        .dropDuplicates(key_columns)
        .orderBy(*key_columns)
    )
    with draft_for(spark, output_dir) as staging_path:
        Folder(spark, staging_path).create()
        uri = quote(Folder(spark, staging_path).qualified(), "/:@")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = _resolve_filesystem(uri)
            all_rows = (row for batch in batches for row in batch.to_pylist())
            for conn_id, rows in groupby(all_rows, itemgetter("conn_id")):
                # Write to a hidden temp file and rename it, so readers never see a failed task's partial file.
                first_row = next(rows)
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, buffer_size=1 << 16) as file:
                    for row in chain([first_row], rows):
                        file.write(row["chunk"])
                fs.move(temp_path, f"{root}/{conn_id}.{first_row['chunk_no']}.cap")
            yield from ()

        sorted_df.mapInArrow(write_partition, "conn_id bigint").write.format(
            "noop"
        ).mode("append").save()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
