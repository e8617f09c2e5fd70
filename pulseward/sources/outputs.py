"""Idempotent output tables: a write can be retried after a failure without duplicating or losing rows.

Each table is a directory with one subdirectory per micro-batch or job run. A batch is written to a hidden
staging directory and committed by renaming it; committed batches are never overwritten. As with Spark's
streaming checkpoints, the storage must support atomic renames and each table must have a single writer.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseward.functions.sql import last_non_null
from pulseward.relational import (
    aggregate,
    left_join_null_safe,
    derive,
    project,
    union_by_name,
)
from pulseward.sources.folders import Folder

BATCH_COLUMN = "batch"
# Null for inserts, false for updates that supersede all earlier rows of the key, true for retractions of those rows.
RETRACTED_COLUMN = "withdrawn"

View = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@contextmanager
def draft_for(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``. Rename it to ``path`` on success, or delete it on failure."""
    staging_dir = Folder(spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
    try:
        yield staging_dir.path
        staging_dir.rename(Folder(spark, path))
    except Exception:
        staging_dir.discard()
        raise
    _log.info("wrote %s", path)


class AppendOnlyTable:
    """An append-only table with one ``batch=<n>`` partition per write."""

    _prefix = f"{BATCH_COLUMN}="

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._file_format = file_format
        self._schema = StructType.fromDDL(schema) if schema else None
        self._written_here: list[int] = []

    def batch_path(self, batch_id: int | str) -> str:
        """Return the directory path of a batch."""
        return f"{self.path}/{self._prefix}{batch_id}"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        suffixes = (
            name.removeprefix(self._prefix)
            for name in Folder(self.spark, self.path).names(self._prefix)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        """Append ``rows`` as a batch. Skip the write and return False if the batch is already committed."""
        self._schema = rows.schema
        target_path = self.batch_path(batch_id)
        if Folder(self.spark, target_path).exists():
            _log.info("%s is already complete", target_path)
            return False
        with draft_for(self.spark, target_path) as staging_path:
            rows.write.format(self._file_format).partitionBy(self.partition_by).save(
                staging_path
            )
        self._written_here.append(batch_id)
        return True

    def discard_before(self, batch_id: int) -> None:
        """Delete batches older than ``batch_id``, but only those written by this instance."""
        while self._written_here and self._written_here[0] < batch_id:
            Folder(self.spark, self.batch_path(self._written_here.pop(0))).discard()

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        reader = self.spark.read.format(self._file_format).option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(
                StructType(list(self._schema)).add(BATCH_COLUMN, "long")
            )
        return reader.load(
            self.path
            if batch_ids is None
            else [self.batch_path(batch_id) for batch_id in batch_ids]
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch, without the ``batch`` column."""
        return self.read([batch_id]).drop(BATCH_COLUMN)

    def read_newest(self) -> DataFrame:
        """Read the latest batch, for tables in which each batch replaces the previous one."""
        return self.read_batch(max(self.batches(), default=0))

    def publish(self, rows: DataFrame, batch_id: int = 0) -> DataFrame:
        """Write a batch and read it back from storage."""
        self.write(rows, batch_id)
        return self.read_batch(batch_id)


class SnapshotTable(AppendOnlyTable):
    """A table fully replaced by each job run: the highest-numbered ``run-<n>`` directory is the current snapshot.

    Runs are not partitions, so reading the root directory cannot union them by accident. Cleaning up
    older runs is left to the table's owner.
    """

    _prefix = "run-"

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the latest snapshot among the given runs (all by default)."""
        run_ids = self.batches() if batch_ids is None else batch_ids
        return self.spark.read.load(
            self.batch_path(max(run_ids, default=0)), self._file_format, self._schema
        )


class ChangelogTable(AppendOnlyTable):
    """A changelog in which later batches can update or retract a key's row, as flagged by the ``withdrawn`` column."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], **options: object
    ):
        super().__init__(spark, path, **options)
        self.keys = list(keys)

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        changelog_df = (
            rows
            if RETRACTED_COLUMN in rows.columns
            else derive(rows, **{RETRACTED_COLUMN: "boolean(NULL)"})
        )
        return super().write(changelog_df, batch_id)

    def log(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the raw changelog as a consumer receives it, including updates and retractions."""
        return super().read(batch_ids)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Return the current rows after applying all updates and retractions."""
        log_df = self.log(batch_ids)
        revisions_df = aggregate(
            log_df.where(f"{RETRACTED_COLUMN} IS NOT NULL"),
            self.keys,
            _revised=f"max({BATCH_COLUMN})",
        )
        is_current = f"{RETRACTED_COLUMN} IS NOT TRUE AND ({BATCH_COLUMN} < _revised) IS NOT TRUE"
        return (
            left_join_null_safe(log_df, revisions_df, self.keys)
            .where(is_current)
            .drop(RETRACTED_COLUMN, "_revised")
        )


def compute_changelog(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and retractions that turn ``old_df`` into ``new_df``.

    Both inputs must have at most one row per key. A retraction carries the values of the deleted row.
    """
    row_struct = f"struct({', '.join(new_df.columns)})"
    union_df = union_by_name(
        project(old_df, *keys, _old=row_struct), project(new_df, *keys, _new=row_struct)
    )
    paired_df = aggregate(
        union_df, keys, _old="any_value(_old, true)", _new="any_value(_new, true)"
    )
    changed_df = paired_df.where("NOT _old <=> _new")
    changed_df = project(
        changed_df,
        row="coalesce(_new, _old)",
        gone="IF(_old IS NULL, NULL, _new IS NULL)",
    )
    return project(changed_df, "row.*", **{RETRACTED_COLUMN: "gone"})


class Publication(NamedTuple):
    """An output definition: its ``keys``, a ``view`` that transforms a job's rows, and a batch ``write`` function."""

    keys: Sequence[str]
    view: View
    write: Callable[[DataFrame, int], object]

    @classmethod
    def to(cls, table: ChangelogTable, view: View) -> "Publication":
        """Create a publication that writes ``view`` to a changelog table."""
        return cls(table.keys, view, table.write)

    def after(self, transform: View) -> "Publication":
        """Return a copy that applies ``transform`` before the view."""
        return self._replace(view=lambda rows: self.view(transform(rows)))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Publish new rows."""
        self.write(self.view(rows), batch_id)

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Publish the changelog that replaces the previously published ``old_df`` with ``new_df``."""
        self.write(
            compute_changelog(self.view(old_df), self.view(new_df), self.keys), batch_id
        )


def last_write(column: str) -> str:
    """Last-write-wins merge rule: take the whole row from the latest batch that wrote the key."""
    return f"max_by({column}, {BATCH_COLUMN})"


def last_cell(column: str) -> str:
    """Partial-update merge rule: keep the latest non-null value of each column."""
    return last_non_null(column, BATCH_COLUMN)


class KeyedTable:
    """A table with one row per key, updated by upserts.

    An upsert appends only the changed rows, so its cost is independent of the table size.
    Reads merge the writes for each key using the aggregate expression that ``merge`` returns per column.
    With ``merge_every``, every n-th batch is compacted into a full snapshot, which bounds the files read and
    the batches a running job retains. This suits state whose size scales with the number of patients or devices.
    Use ``MergeOnReadTable`` for tables that grow over time, or when a batch needs only a subset of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        merge: Callable[[str], str] = last_write,
        merge_every: int | None = None,
    ):
        self.changes = AppendOnlyTable(spark, path)
        self.keys = list(keys)
        self._merge_rule = merge
        self._merge_every = merge_every

    def upsert(self, rows: DataFrame, batch_id: int) -> bool:
        """Upsert ``rows`` (at most one per key) as the next batch. Replaying a batch is a no-op."""
        if batch_id and self._last_whole(batch_id) == batch_id:
            previous_df = self.changes.read(
                range(self._last_whole(batch_id - 1), batch_id)
            )
            rows = self.combine(
                union_by_name(
                    derive(rows, **{BATCH_COLUMN: f"{batch_id}L"}), previous_df
                )
            )
            self.changes.discard_before(self._last_whole(batch_id - 1))
        return self.changes.write(rows, batch_id)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        committed_ids = self.changes.batches() or [0]
        return self._merged(
            [
                batch_id
                for batch_id in committed_ids
                if batch_id >= self._last_whole(committed_ids[-1])
            ]
        )

    def before(self, batch_id: int) -> DataFrame | None:
        """Read the state as of just before ``batch_id``, even on replay. Return None for the first batch."""
        return (
            self._merged(range(self._last_whole(batch_id - 1), batch_id))
            if batch_id
            else None
        )

    def combine(self, changes_df: DataFrame) -> DataFrame:
        """Merge changes into one row per key using the table's merge rule."""
        columns = changes_df.drop(BATCH_COLUMN).columns
        merge_exprs = {
            name: self._merge_rule(name) for name in columns if name not in self.keys
        }
        return aggregate(changes_df, self.keys, **merge_exprs).selectExpr(columns)

    def _last_whole(self, batch_id: int) -> int:
        """Return the ID of the latest full snapshot at or before ``batch_id``."""
        return batch_id - batch_id % self._merge_every if self._merge_every else 0

    def _merged(self, batch_ids: Sequence[int]) -> DataFrame:
        changes_df = self.changes.read(batch_ids)
        return (
            changes_df.drop(BATCH_COLUMN)
            if len(batch_ids) == 1
            else self.combine(changes_df)
        )


def open_state_table(spark: SparkSession, path: str, keys: Sequence[str]) -> KeyedTable:
    """Open a state table, which is compacted periodically because the job reads it in every batch."""
    return KeyedTable(spark, path, keys, merge_every=8)
