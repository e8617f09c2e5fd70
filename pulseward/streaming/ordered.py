"""Streaming jobs that depend on per-key row order but accept out-of-order input.

In addition to its live state, each job keeps a *journal* of every processed row with its results, and a
*checkpoint* of each key's state after every batch. In-order rows need only the live state. A late row
rolls its key back to the last checkpoint before it, and the key's journal is replayed
from there. The outputs then receive the difference: inserted and updated rows, and a
retraction for each row that is no longer valid. All three tables are bucketed and sorted by patient, so a
batch reads only its own patients. The journal and checkpoints are partitioned by day, and trimming compacts
their expired partitions into one checkpoint per key.
"""

from abc import abstractmethod
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.times import SECOND, day_order, floor_timestamp, to_utc_date
from pulseward.operators.timeline import attach_salted
from pulseward.plans.runs import Action, run_concurrently
from pulseward.relational import (
    aggregate,
    left_join_null_safe,
    derive,
    join_null_safe,
    get_latest_per_key,
    project,
    union_by_name,
)
from pulseward.sources.folders import Folder
from pulseward.sources.outputs import (
    BATCH_COLUMN,
    AppendOnlyTable,
    Publication,
    compute_changelog,
)
from pulseward.sources.scratch import scratch_scope
from pulseward.sources.stores import MergeOnReadTable
from pulseward.streaming.job import StreamJob
from pulseward.streaming.timers import TimerStore
from pulseward.streaming.trimming import (
    HISTORY_DAYS,
    get_retention_cutoff,
    is_before_cutoff,
    is_trimmed_day,
)


class _ReplayPlan(NamedTuple):
    """The ``keys`` to replay, their base checkpoints, and the journal rows and checkpoints after those.

    ``history`` includes each key's ``_since``: the time from which its results may change.
    """

    keys: DataFrame
    bases: DataFrame
    history: DataFrame
    outdated: DataFrame


class OrderedStream(StreamJob):
    """A job that updates state per ``keys``, processing rows in ``order``: a timestamp, then a tie-breaker column.

    Rows that match on all of these columns are duplicates. Late rows are saved unmodified in ``overtaken``
    and applied in the batch in which they arrive. With ``hold_late`` they are deferred until :meth:`repair`,
    so that replays don't delay in-order rows.
    """

    keys: tuple[str, ...] = ("patient_id",)
    order: tuple[str, str]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        hold_late: bool,
        buckets: int | None,
        timed: bool = False,
    ):
        super().__init__(spark, output, timed=timed)
        self._time, self._position = self.order[0], f"struct({', '.join(self.order)})"
        self._row_key = [*self.keys, *self.order]
        self._hold_late = hold_late
        self.state = MergeOnReadTable(
            spark, f"{output}/state/live", self.keys, buckets=buckets
        )
        self.journal, self.checkpoints = (
            MergeOnReadTable(
                spark,
                f"{output}/state/{name}",
                self._row_key,
                to_utc_date(self._time),
                buckets=buckets,
            )
            for name in ("journal", "checkpoints")
        )
        self.overtaken = AppendOnlyTable(spark, f"{output}/overtaken")
        self.too_late = AppendOnlyTable(spark, f"{output}/too_late")
        self._repairs = AppendOnlyTable(spark, f"{output}/repairs")

    def arrivals(self, batch_df: DataFrame) -> DataFrame:
        """Return the input rows with their original columns, plus ``keys``, ``order`` and any others the job needs."""
        return batch_df

    def admit(self, input_df: DataFrame, step_id: int) -> DataFrame:
        """Return the rows to process. An optional ``displaces`` struct identifies a previous row to retract."""
        return input_df

    def side_writes(
        self, input_df: DataFrame, applied_df: DataFrame, step_id: int
    ) -> list[Action]:
        """Return write actions that replays never revise, given all input rows and those applied in this step."""
        return []

    @abstractmethod
    def advance(self, df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        """Process admitted rows, starting from ``state_df``. Return each row once, with its result columns."""

    def as_admitted(self, processed_df: DataFrame) -> DataFrame:
        """Restore any input columns that :meth:`advance` overwrote."""
        return processed_df

    @abstractmethod
    def states(self, processed_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        """Return the new state of each key in ``processed_df``, with the ``order`` columns of its latest row."""

    @abstractmethod
    def publications(self) -> list[Publication]:
        """Return the job's outputs. Each output row may depend only on processed rows with the same key and second."""

    def compute(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        self._finish_repair()
        return self._step(batch_df, self._step_of(batch_id), is_repair=False)

    def waiting(self) -> DataFrame | None:
        """Return the late rows received since the last repair, or None if there are none."""
        last_repair_id = max(self._repairs.batches(), default=-1)
        step_ids = [
            step_id for step_id in self.overtaken.batches() if step_id > last_repair_id
        ]
        return self.overtaken.read(step_ids).drop(BATCH_COLUMN) if step_ids else None

    def repair(self, backfill_df: DataFrame | None = None) -> DataFrame:
        """Apply the pending late rows and any rows in ``backfill_df``, and return the job's result.

        The stream must be stopped, and resumes from the repaired state. Reapplying a row has
        no effect, and a failed repair is completed by the next repair or batch.
        """
        step_id = self._step_of(self.next_batch())
        self._finish_repair()
        if (pending_df := self.waiting()) is not None or backfill_df is not None:
            self._repairs.write(union_by_name(pending_df, backfill_df), step_id)
            self._finish_repair()
        return self.result()

    def trim(self, as_of: datetime, keep_days: int = HISTORY_DAYS) -> None:
        """Compact history older than the last ``keep_days`` full UTC days into one checkpoint per key.

        Outputs are unchanged. Late rows for retained days are still applied, while rows for trimmed days
        are written unmodified to ``too_late``. The stream must be stopped. Pending late
        rows are applied first, the latest day with data is always retained, and a failed trim
        is safe to retry.
        """
        self.repair()
        if (
            cutoff := get_retention_cutoff(self.journal.parts(), as_of, keep_days)
        ) is None:
            return
        is_expired = partial(is_trimmed_day, horizon=cutoff)
        with scratch_scope():
            base_states_df = self.store(
                self._latest(self.checkpoints.read(is_expired)), "bases"
            )
            resume_positions_df = project(
                base_states_df, *self.keys, _resumes=self._position
            )
            history_df = attach_salted(
                self.journal.read(is_expired),
                resume_positions_df,
                self.keys,
                self.order,
            )
            history_df = self.store(
                history_df.where(f"({self._position} <= _resumes) IS NOT TRUE").drop(
                    "_resumes"
                ),
                "history",
            )
            # Any set of checkpoints is valid while the journal is complete, so a failure between these writes is safe.
            self.checkpoints.replace(
                is_expired,
                self._caught_up(
                    base_states_df, history_df, self.journal.notes()["admitted"]
                ),
            )
            self.journal.replace(is_expired, horizon=cutoff)

    def horizon(self, step_id: int | None = None) -> str | None:
        """Return the retention cutoff (the first UTC day that still accepts rows), or None if nothing has been trimmed."""
        return self.journal.notes(step_id).get("horizon")

    def superseded(self) -> list[str]:
        """Return the history directories that are no longer read."""
        return self.journal.superseded() + self.checkpoints.superseded()

    def _step_of(self, batch_id: int) -> int:
        """Map a batch ID to the step ID used by the outputs, which counts both micro-batches and repairs."""
        for repair_id in self._repairs.batches():
            batch_id += repair_id <= batch_id
        return batch_id

    def _finish_repair(self) -> None:
        for step_id in self._repairs.batches()[-1:]:
            if not (
                done_marker := Folder(
                    self.spark, f"{self._repairs.batch_path(step_id)}/_done"
                )
            ).exists():
                with scratch_scope():
                    run_concurrently(
                        self.spark,
                        *self._step(
                            self._repairs.read_batch(step_id), step_id, is_repair=True
                        ),
                    )
                done_marker.create()

    def _step(
        self, batch_df: DataFrame, step_id: int, *, is_repair: bool
    ) -> list[Action]:
        input_df, writes = self.store(self.arrivals(batch_df)), []
        if cutoff := self.horizon(step_id):
            is_too_late = is_before_cutoff(self._time, cutoff)
            writes.append(
                partial(
                    self.too_late.write,
                    input_df.where(is_too_late).select(batch_df.columns),
                    step_id,
                )
            )
            input_df = input_df.where(f"NOT {is_too_late}")
        new_df, live_state_df = run_concurrently(
            self.spark,
            lambda: self.admit(input_df, step_id),
            lambda: self.state.lookup(input_df.select(*self.keys), before=step_id),
        )
        admitted_columns = new_df.drop("displaces").columns
        replay_plan = None
        if (
            live_state_df is not None
            and (flagged_df := self._judge(new_df, live_state_df, step_id)) is not None
        ):
            new_df = flagged_df
            late_df = flagged_df.where("_late")
            if not late_df.isEmpty():
                if not is_repair:
                    raw_late_df = input_df.dropDuplicates(list(self.order)).join(
                        late_df, list(self.order), "semi"
                    )
                    writes.append(
                        partial(
                            self.overtaken.write,
                            raw_late_df.select(batch_df.columns),
                            step_id,
                        )
                    )
                if self._hold_late and not is_repair:
                    new_df = flagged_df.where("NOT _late")
                else:
                    replay_plan = self._rewind(self._with_displaced(late_df), step_id)
        writes += self.side_writes(input_df, new_df, step_id)
        if replay_plan is None:
            return (
                self._continue(new_df.select(admitted_columns), live_state_df, step_id)
                + writes
            )
        return self._rework(new_df, admitted_columns, replay_plan, step_id) + writes

    def _with_displaced(self, df: DataFrame) -> DataFrame:
        """Return the key and order columns of the given rows and of the rows they replace."""
        replaced_df = (
            df.where("displaces IS NOT NULL").select("displaces.*")
            if "displaces" in df.columns
            else None
        )
        return union_by_name(df.select(self._row_key), replaced_df).select(
            self._row_key
        )

    def _is_behind(self, position_expr: str, step_id: int) -> str:
        """Build a SQL predicate for whether a position is late relative to ``_reached``, its key's live state position."""
        return f"({position_expr} <= _reached) IS TRUE"

    def _judge(
        self, new_df: DataFrame, live_state_df: DataFrame, step_id: int
    ) -> DataFrame | None:
        """Return the rows not yet in the journal with a ``_late`` flag, or None if all rows are in order."""
        replaces_row = (
            "displaces IS NOT NULL" if "displaces" in new_df.columns else "false"
        )
        start_positions_df = aggregate(
            new_df,
            self.keys,
            _start=f"min({self._position})",
            _displacing=f"bool_or({replaces_row})",
        )
        state_positions_df = project(live_state_df, *self.keys, _reached=self._position)
        if (
            left_join_null_safe(start_positions_df, state_positions_df, self.keys)
            .where(f"{self._is_behind('_start', step_id)} OR _displacing")
            .isEmpty()
        ):
            return None
        is_late = f"{self._is_behind(self._position, step_id)} OR {replaces_row}"
        flagged_df = derive(
            attach_salted(new_df, state_positions_df, self.keys, self.order),
            _late=is_late,
        ).drop("_reached")
        lookup_keys_df = project(
            flagged_df.where("_late"), self.keys[0], part=to_utc_date(self._time)
        )
        existing_df = self.journal.lookup(lookup_keys_df, before=step_id).select(
            self._row_key
        )
        return self.store(
            join_null_safe(
                flagged_df.dropDuplicates(self._row_key),
                existing_df,
                self._row_key,
                "anti",
            ),
            "judged",
        )

    def _rewind(self, changed_df: DataFrame, step_id: int) -> _ReplayPlan:
        """Plan a replay of each key from the timestamp of its earliest changed row, floored to the second."""
        keys_df = aggregate(
            changed_df, self.keys, _since=floor_timestamp(f"min({self._time})", SECOND)
        )
        checkpoints_df = self._checkpoints_for(keys_df, step_id)
        is_before_change = f"{self._time} < _since"
        state_columns = checkpoints_df.drop("_since").columns
        latest_state_expr = (
            f"max_by(struct({', '.join(state_columns)}), {self._position})"
        )
        plan_df = self.store(
            left_join_null_safe(
                keys_df,
                aggregate(
                    checkpoints_df.where(is_before_change),
                    self.keys,
                    _base=latest_state_expr,
                ),
                self.keys,
            ),
            "plan",
        )

        first_day_expr = f"IF(count(_base) = count(*), string({to_utc_date(f'min(_base.{self._time})')}), NULL)"
        first_day = plan_df.selectExpr(first_day_expr).first()[0]
        journal_df = self.journal.lookup(
            plan_df,
            lambda partition: not first_day
            or day_order(partition) >= day_order(first_day),
            before=step_id,
        )
        resume_position_expr = f"IF(_base IS NULL, NULL, struct({', '.join(f'_base.{name}' for name in self.order)}))"
        history_df = attach_salted(
            journal_df,
            project(plan_df, *self.keys, "_since", _resumes=resume_position_expr),
            self.keys,
            self.order,
        )
        history_df = history_df.where(
            f"_since IS NOT NULL AND ({self._position} <= _resumes) IS NOT TRUE"
        )
        history_df = self.store(history_df.drop("_resumes"), "history")
        base_states_df = plan_df.where("_base IS NOT NULL").select("_base.*")
        return _ReplayPlan(
            plan_df.select(*self.keys),
            base_states_df,
            history_df,
            checkpoints_df.where(f"NOT {is_before_change}").drop("_since"),
        )

    def _checkpoints_for(self, keys_df: DataFrame, step_id: int) -> DataFrame:
        """Read checkpoints from the first changed day onward, plus older ones for keys with none before ``_since``."""

        def read_checkpoints(lookup_keys_df: DataFrame, days: set[str]) -> DataFrame:
            return join_null_safe(
                self.checkpoints.lookup(lookup_keys_df, days, before=step_id),
                lookup_keys_df,
                self.keys,
            )

        days = set(self.checkpoints.parts(step_id))
        first_day = keys_df.selectExpr(f"string({to_utc_date('min(_since)')})").first()[
            0
        ]
        older_days = {day for day in days if day_order(day) < day_order(first_day)}
        recent_df = read_checkpoints(keys_df, days - older_days)
        if not older_days:
            return recent_df
        keys_with_base_df = (
            recent_df.where(f"{self._time} < _since").select(*self.keys).distinct()
        )
        return union_by_name(
            recent_df,
            read_checkpoints(
                join_null_safe(keys_df, keys_with_base_df, self.keys, "anti"),
                older_days,
            ),
        )

    def _continue(
        self, new_df: DataFrame, live_state_df: DataFrame | None, step_id: int
    ) -> list[Action]:
        processed_df = self.store(self.advance(new_df, live_state_df), "worked")
        new_state_df = self.states(processed_df, live_state_df)
        return [
            *(
                partial(publication.add, processed_df, step_id)
                for publication in self.publications()
            ),
            lambda: self.journal.upsert(processed_df, step_id, admitted=new_df.columns),
            lambda: self.checkpoints.upsert(new_state_df, step_id),
            lambda: self._keep(new_state_df, live_state_df, None, step_id),
        ]

    def _rework(
        self,
        new_df: DataFrame,
        admitted_columns: list[str],
        replay_plan: _ReplayPlan,
        step_id: int,
    ) -> list[Action]:
        live_state_df = self.state.lookup(self._with_displaced(new_df), before=step_id)
        is_before_change = f"{self._time} < _since"
        preceding_df = replay_plan.history.where(is_before_change)
        invalidated_df = replay_plan.history.where(f"NOT {is_before_change}").drop(
            "_since"
        )
        # Also checkpoint the state just before the change, so consistently late data doesn't cause ever longer replays.
        restored_state_df = self._caught_up(
            replay_plan.bases, preceding_df, admitted_columns
        )
        initial_state_df = union_by_name(
            join_null_safe(live_state_df, replay_plan.keys, self.keys, "anti"),
            restored_state_df,
        )

        replay_df = join_null_safe(
            self.as_admitted(invalidated_df),
            self._with_displaced(new_df),
            self._row_key,
            "anti",
        )
        processed_df = self.store(
            self.advance(
                union_by_name(
                    new_df.select(admitted_columns), replay_df.select(admitted_columns)
                ),
                initial_state_df,
            ),
            "worked",
        )
        new_state_df = self.states(processed_df, initial_state_df)
        return [
            *(
                partial(publication.revise, invalidated_df, processed_df, step_id)
                for publication in self.publications()
            ),
            lambda: self.journal.upsert(
                compute_changelog(invalidated_df, processed_df, self._row_key), step_id
            ),
            lambda: self.checkpoints.upsert(
                compute_changelog(
                    replay_plan.outdated,
                    union_by_name(restored_state_df, new_state_df),
                    self._row_key,
                ),
                step_id,
            ),
            lambda: self._keep(
                self._latest(restored_state_df, new_state_df),
                live_state_df,
                replay_plan.keys,
                step_id,
            ),
        ]

    def _caught_up(
        self,
        base_states_df: DataFrame,
        journal_df: DataFrame,
        admitted_columns: list[str],
    ) -> DataFrame:
        """Replay journal rows on top of the base checkpoints, and return the latest state of each key in either input."""
        new_state_df = self.states(
            self.advance(
                self.as_admitted(journal_df).select(admitted_columns), base_states_df
            ),
            base_states_df,
        )
        return self.store(self._latest(base_states_df, new_state_df), "resumed")

    def _latest(self, *state_dfs: DataFrame) -> DataFrame:
        return get_latest_per_key(union_by_name(*state_dfs), self.keys, self._position)

    def _keep(
        self,
        new_state_df: DataFrame,
        live_state_df: DataFrame | None,
        replayed_keys_df: DataFrame | None,
        step_id: int,
    ) -> None:
        """Upsert the new live state, deleting the state of replayed keys that have no rows left."""
        if replayed_keys_df is not None:
            new_state_df = compute_changelog(
                join_null_safe(live_state_df, replayed_keys_df, self.keys, "semi"),
                new_state_df,
                self.keys,
            )
        self.state.upsert(new_state_df, step_id)


class StateEvictingStream(OrderedStream):
    """An ordered stream whose states expire at ``due_at``, from which point they can't affect any row.

    A state is evicted from the live table once the clock (the maximum event time across all keys) reaches it.
    A row older than the clock whose key has no live state is treated as late, and the evicted state
    is restored from the checkpoints. Eviction therefore never changes a result.
    """

    def __init__(
        self, spark: SparkSession, output: str, *, hold_late: bool, buckets: int | None
    ):
        super().__init__(spark, output, hold_late=hold_late, buckets=buckets)
        self.state = TimerStore(
            spark, self.state.path, self.keys, slot_seconds=10, buckets=buckets
        )

    def _is_behind(self, position_expr: str, step_id: int) -> str:
        is_before_clock = f"{position_expr}.{self._time} < timestamp_micros({self.state.clock(step_id)}L)"
        return f"IF(_reached IS NULL, {is_before_clock}, {position_expr} <= _reached)"

    def _keep(
        self,
        new_state_df: DataFrame,
        live_state_df: DataFrame | None,
        replayed_keys_df: DataFrame | None,
        step_id: int,
    ) -> None:
        clock_candidates = (
            new_state_df.selectExpr(f"unix_micros(max({self._time}))").first()[0],
            self.state.clock(step_id),
        )
        affected_keys_df = union_by_name(
            new_state_df.select(*self.keys), replayed_keys_df
        )
        cancelled_timers_df = (
            None
            if live_state_df is None
            else join_null_safe(live_state_df, affected_keys_df, self.keys, "semi")
        )
        self.state.advance(
            max(
                (micros for micros in clock_candidates if micros is not None), default=0
            ),
            step_id,
            new_state_df,
            cancelled_timers_df,
        )
