"""Timer state, stored in a table partitioned by the time slot in which each timer is due.

Finding due timers scans only the partitions up to the current time, and expired partitions are dropped without
being read. The cost of advancing the clock depends only on the due keys, and the table holds only pending timers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.times import SECOND
from pulseward.relational import union_by_name
from pulseward.sources.outputs import compute_changelog
from pulseward.sources.stores import MergeOnReadTable


class TimerStore(MergeOnReadTable):
    """Stores at most one timer per key, with ``due_at`` and any other columns. Clock times are epoch microseconds."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        slot_seconds: int,
        buckets: int | None = None,
    ):
        self._slot_micros = slot_seconds * SECOND
        self._slot = f"floor(unix_seconds(due_at) / {slot_seconds})"
        super().__init__(spark, path, [*keys, "due_at"], self._slot, buckets=buckets)

    def clock(self, batch_id: int | None = None) -> int | None:
        """Return the time up to which timers have fired before ``batch_id``."""
        return self.notes(batch_id).get("clock")

    def due(self, now_micros: int, batch_id: int) -> DataFrame | None:
        """Return the timers that fire in ``batch_id``, or None if no timer has been set yet."""
        if self.clock(batch_id) is None:
            return None
        candidates_df = self.read(
            lambda slot: int(slot) <= now_micros // self._slot_micros, before=batch_id
        )
        return candidates_df.where(f"due_at <= timestamp_micros({now_micros}L)")

    def advance(
        self,
        now_micros: int,
        batch_id: int,
        timers_df: DataFrame,
        cancelled_df: DataFrame | None,
    ) -> None:
        """Advance the clock, delete fired and cancelled timers, and upsert those in ``timers_df`` that aren't yet due."""
        current_slot = now_micros // self._slot_micros
        is_due = f"due_at <= timestamp_micros({now_micros}L)"
        changes_df = timers_df.where(f"NOT {is_due}")
        if self.clock(batch_id) is not None:
            fired_df = self.read([str(current_slot)], before=batch_id).where(is_due)
            deleted_df = (
                union_by_name(fired_df, cancelled_df)
                .where(f"{self._slot} >= {current_slot}")
                .dropDuplicates(self.keys)
            )
            changes_df = compute_changelog(deleted_df, changes_df, self.keys)
        self.upsert(
            changes_df,
            batch_id,
            replacing=lambda slot: int(slot) < current_slot,
            clock=now_micros,
        )
