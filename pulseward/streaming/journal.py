"""Persist a stream's rows so that results can be corrected for arbitrarily late data.

A watermark would drop late rows, and a state store without eviction would hold a key's entire
history in one value. A journal stores the rows in a table partitioned by day and bucketed by key,
plus one *head* per key and kind: its latest row and the days on which it has data. In-order rows
need only the heads of their keys. A late row reads only its own key's rows, back to the last earlier day with data.
Trimming compacts expired days to the latest row per key and kind, which is all that later rows need from them.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.times import to_utc_date
from pulseward.operators.timeline import attach_salted
from pulseward.plans.runs import Action
from pulseward.relational import (
    aggregate,
    derive,
    get_latest_per_key,
    project,
    union_by_name,
)
from pulseward.sources.outputs import AppendOnlyTable
from pulseward.sources.stores import MergeOnReadTable
from pulseward.streaming.job import StreamJob
from pulseward.streaming.trimming import (
    HISTORY_DAYS,
    get_retention_cutoff,
    is_before_cutoff,
    is_trimmed_day,
)


class Journal:
    """A stream's row history per ``key`` and ``kind``, ordered by ``ts`` and then ``tie_breakers``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        kind: str,
        tie_breakers: Sequence[str],
        buckets: int | None,
    ):
        self._key, self._kind = key, kind
        self._position = f"struct(ts, {', '.join(tie_breakers)})"
        self._rows = MergeOnReadTable(
            spark,
            f"{path}/rows",
            [key, "ts", kind, *tie_breakers],
            to_utc_date("ts"),
            buckets=buckets,
        )
        self._heads = MergeOnReadTable(
            spark,
            f"{path}/heads",
            [key, kind],
            buckets=buckets,
            merge=self._merge_heads,
        )

    def writes(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        """Return the write actions that upsert a batch's rows and heads."""
        heads_df = self._heads.combine(
            derive(batch_df, days=f"array({to_utc_date('ts')})")
        )
        return [
            lambda: self._rows.upsert(batch_df, batch_id),
            lambda: self._heads.upsert(heads_df, batch_id),
        ]

    def context(
        self, batch_df: DataFrame, batch_id: int, extra_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return a batch unioned with the historical rows needed to process it.

        For each key, this includes all rows from its earliest new row onward, plus the latest preceding row
        of each kind, flagged ``lead_in``. ``seen`` flags rows from earlier batches. ``extra_keys_df`` lists
        additional keys, each treated as if it had a new row at ``ts``.
        """
        new_df = derive(batch_df, seen="false", lead_in="false")
        key = self._key
        affected_keys_df = aggregate(
            union_by_name(batch_df.select(key, "ts"), extra_keys_df),
            [key],
            oldest_new="min(ts)",
        )
        if (heads_df := self._heads.lookup(affected_keys_df, before=batch_id)) is None:
            return new_df
        heads_df = heads_df.join(affected_keys_df, key)
        late_keys_df = heads_df.where("ts >= oldest_new").select(
            key, self._kind, "oldest_new", "days"
        )
        days_expr = _required_days_sql(to_utc_date("oldest_new"))
        stored_df = self._rows.lookup(
            project(late_keys_df, key, part=f"explode({days_expr})"), before=batch_id
        )
        joined_df = attach_salted(
            stored_df, late_keys_df.drop("days"), [key, self._kind], ["ts"]
        )
        history_df = union_by_name(
            heads_df.where("ts < oldest_new").drop("days"),
            joined_df.where("oldest_new IS NOT NULL"),
        )
        history_df = derive(history_df, seen="true", lead_in="ts < oldest_new").drop(
            "oldest_new"
        )
        preceding_df = get_latest_per_key(
            history_df.where("lead_in"), [key, self._kind], self._position
        )
        return union_by_name(new_df, history_df.where("NOT lead_in"), preceding_df)

    def read(self) -> DataFrame:
        """Return all retained rows."""
        return self._rows.read()

    def horizon(self, batch_id: int | None = None) -> str | None:
        """Return the retention cutoff (the first fully retained UTC day), or None if nothing has been trimmed."""
        return self._rows.notes(batch_id).get("horizon")

    def trim(self, as_of: datetime, keep_days: int) -> None:
        """Compact partitions older than the last ``keep_days`` full days to the latest row per key and kind."""
        cutoff = get_retention_cutoff(self._rows.parts(), as_of, keep_days)
        previous_cutoff = self.horizon()
        if cutoff is None or (
            previous_cutoff and not is_trimmed_day(previous_cutoff, cutoff)
        ):
            return
        is_expired = partial(is_trimmed_day, horizon=cutoff)
        latest_df = get_latest_per_key(
            self._rows.read(is_expired), [self._key, self._kind], self._position
        )
        self._rows.replace(is_expired, latest_df, horizon=cutoff)
        # A head that lists extra days is still valid, so a failure before this step is safe.
        self._heads.rewrite(
            None,
            lambda heads_df: derive(
                heads_df, days=_required_days_sql(f"DATE '{cutoff}'")
            ),
        )

    def superseded(self) -> list[str]:
        """Return the directories that are no longer read."""
        return self._rows.superseded() + self._heads.superseded()

    def _merge_heads(self, column: str) -> str:
        if column == "days":
            return "sort_array(array_distinct(flatten(collect_set(days))))"
        return f"max_by({column}, {self._position})"


class JournaledStream(StreamJob):
    """A job that processes each batch together with the ``journal`` rows it can affect."""

    journal: Journal

    @property
    def too_late(self) -> AppendOnlyTable:
        """The table of rows that arrived after their day was trimmed."""
        return AppendOnlyTable(self.spark, f"{self.output}/too_late")

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        """Return a batch's write actions, excluding the journal writes. ``batch_df`` is already materialized."""

    def compute(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        input_df = self.store(batch_df)
        too_late_writes = []
        if cutoff := self.journal.horizon(batch_id):
            is_too_late = is_before_cutoff("ts", cutoff)
            too_late_writes.append(
                partial(self.too_late.write, input_df.where(is_too_late), batch_id)
            )
            input_df = input_df.where(f"NOT {is_too_late}")
        return [
            *self.apply(input_df, batch_id),
            *self.journal.writes(input_df, batch_id),
            *too_late_writes,
        ]

    def trim(self, as_of: datetime, keep_days: int = HISTORY_DAYS) -> None:
        """Compact journal rows older than the last ``keep_days`` full UTC days to one row per key and kind.

        Outputs are unchanged. Late rows for retained days are still applied, while rows for trimmed days
        are written to ``too_late``. The stream must be stopped at a batch boundary.
        The latest day with data is always retained, and a failed trim is safe to retry.
        """
        self.next_batch()
        self.journal.trim(as_of, keep_days)

    def superseded(self) -> list[str]:
        """Return the history directories that are no longer read."""
        return self.journal.superseded()


def _required_days_sql(first_day: str) -> str:
    """Build SQL that filters a head's ``days`` to those from ``first_day`` onward, plus the latest one before it."""
    return f"filter(days, (day, at) -> (get(days, at + 1) < {first_day}) IS NOT TRUE)"
