"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pulseward.sources.folders import Folder
from pulseward.sources.tables import is_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root directory. Local mode falls back to a temp directory deleted when Python exits."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="pulseward-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, registered for cleanup if a ``scratch_scope`` is active."""
    path = (
        f"{get_scratch_root(spark).rstrip('/')}/pulseward/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dirs = _scoped_folders.get()
    if scratch_dirs is not None:
        scratch_dirs.append(Folder(spark, path))
    return path


def materialize(
    rows: DataFrame,
    prefix: str,
    read_session: SparkSession | None = None,
    *,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, truncating the lineage."""
    spark = read_session or rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize an expensive DataFrame for reuse, unless the input is small.

    The scratch root is required either way, so that a job doesn't start failing when its input grows.
    """
    get_scratch_root(rows.sparkSession)
    return rows if is_small(rows) else materialize(rows, prefix)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the ``with`` block."""
    scratch_dirs: list[Folder] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()
