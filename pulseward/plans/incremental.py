"""Update trends and baselines incrementally, without rereading the full history."""

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.clinical import history_percent_change, classify_trend
from pulseward.functions.numbers import round_to_tenth
from pulseward.functions.times import to_utc_date
from pulseward.operators import tracking
from pulseward.operators.points import POINT_KEY, SERIES_KEY, filter_finite_points
from pulseward.operators.timeline import Timeline
from pulseward.plans.runs import run_concurrently, resolve_ledger_path
from pulseward.relational import aggregate, derive, project, salted_join, union_by_name
from pulseward.sources.folders import Folder
from pulseward.sources.outputs import BATCH_COLUMN, AppendOnlyTable, open_state_table
from pulseward.sources.scratch import materialize, materialize_if_large, scratch_scope
from pulseward.sources.stores import MergeOnReadTable
from pulseward.sources.tables import read_parquet

_WRITE_COLUMNS = (*POINT_KEY, "value", "write_id")


class SeriesStateTable:
    """State table holding each series' baseline and last ten values, updated by numbered runs.

    A baseline can't be updated with out-of-order points. Such a write is skipped if an earlier run already
    processed it; otherwise it is stored in ``late`` until :meth:`recompute` applies it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.late = AppendOnlyTable(spark, f"{path}/late")
        self._table = open_state_table(spark, f"{path}/series", SERIES_KEY)
        self._write_ids = MergeOnReadTable(
            spark, f"{path}/write_ids", ["patient_id", "write_id"], "point_date"
        )
        self._recomputed = AppendOnlyTable(spark, f"{path}/recomputed")

    def next_run(self) -> int:
        """Return the run number following the last completed run."""
        return max(self._table.changes.batches(), default=-1) + 1

    def has_seen(self, vital_points: DataFrame) -> bool:
        """Return whether at least one run has completed and all of these writes were already processed."""
        run = self.next_run()
        return run > 0 and all(df.isEmpty() for df in self._unseen(vital_points, run))

    def advance(self, vital_points: DataFrame, run: int) -> None:
        """Apply new points to the state from run ``run - 1``. Runs are numbered from 0 and are idempotent."""
        with scratch_scope():
            writes, late_writes = self._unseen(vital_points, run)
            writes = materialize_if_large(
                project(writes, *_WRITE_COLUMNS), "new-points"
            )
            seeded = tracking.with_seed_rows(
                writes, self._table.before(run), SERIES_KEY, ["value"]
            )
            states = _compute_final_states(
                derive(seeded, write_id="coalesce(write_id, 0)")
            )
            write_ids = project(
                union_by_name(writes, late_writes),
                "patient_id",
                "write_id",
                point_date=to_utc_date("ts"),
            )
            run_concurrently(
                late_writes.sparkSession,
                lambda: self.late.write(late_writes, run),
                lambda: self._write_ids.upsert(write_ids, run),
            )
            self._table.upsert(derive(states, run=str(run)), run)

    def waiting(self) -> DataFrame:
        """Return the late writes that have not been applied to the state yet."""
        last_recompute_run = max(self._recomputed.batches(), default=-1)
        return (
            self.late.read()
            .where(
                f"{BATCH_COLUMN} > {last_recompute_run} AND {BATCH_COLUMN} < {self.next_run()}"
            )
            .drop(BATCH_COLUMN)
        )

    def recompute(self, history: DataFrame) -> None:
        """Rebuild the series that have pending late writes, in a separate run. Other series are unchanged.

        ``history`` must contain the writes of all earlier runs; unprocessed writes are left for :meth:`advance`.
        Raises ``ValueError`` if the history would reduce a baseline's sample count, for example after data expiry.
        """
        run = self.next_run()
        if not run or (pending_writes := self.waiting()).isEmpty():
            return
        affected_series = pending_writes.select(*SERIES_KEY).distinct()
        with scratch_scope():
            affected_history = salted_join(
                project(filter_finite_points(history), *_WRITE_COLUMNS),
                affected_series,
                SERIES_KEY,
            )
            writes = union_by_name(
                affected_history.join(
                    self._seen_ids(affected_series, run), "write_id", "semi"
                ),
                pending_writes.select(*_WRITE_COLUMNS),
            )
            states = materialize(
                _compute_final_states(
                    materialize_if_large(writes.distinct(), "history")
                ),
                "states",
            )
            stored_counts = project(
                self._table.before(run),
                *SERIES_KEY,
                stored_samples="value_state.sample_count",
            )
            if (
                not states.join(stored_counts, list(SERIES_KEY))
                .where("value_state.sample_count < stored_samples")
                .isEmpty()
            ):
                raise ValueError(
                    "the history lacks points that the baselines have taken in"
                )
            self._table.upsert(derive(states, run=str(run)), run)
        # Record the recompute last, so the late writes stay pending after a failure.
        self._recomputed.write(affected_series, run)

    def read(self) -> DataFrame:
        """Return each series' latest value, baseline and trend, and its ``new_points`` count for the last run."""
        last_run = self.next_run() - 1
        return project(
            derive(
                self._table.read(), change=history_percent_change("value_state.recent")
            ),
            *SERIES_KEY,
            "last_ts",
            latest_value="element_at(value_state.recent, -1)",
            sample_count="value_state.sample_count",
            baseline_mean="value_state.mean",
            baseline_stddev="value_state.stddev",
            change_rate=round_to_tenth("change"),
            trend=classify_trend("change_rate"),
            new_points=f"IF(run = {last_run}, run_points, 0)",
        )

    def _seen_ids(self, lookup_keys: DataFrame, run: int) -> DataFrame:
        """Return the write IDs that earlier runs processed for the patients in ``lookup_keys``.

        If ``lookup_keys`` has a ``part`` column, the lookup is limited to those date partitions.
        """
        return self._write_ids.lookup(lookup_keys, before=run).select("write_id")

    def _unseen(self, vital_points: DataFrame, run: int) -> tuple[DataFrame, DataFrame]:
        """Return the unprocessed writes as ``(in_order, late)``. Only out-of-order writes need a write ID lookup."""
        writes = filter_finite_points(vital_points)
        state = self._table.before(run)
        if state is not None:
            last_timestamps = state.select(*SERIES_KEY, "last_ts")
            first_timestamps = aggregate(writes, SERIES_KEY, first_ts="min(ts)")
            if (
                not first_timestamps.join(last_timestamps, list(SERIES_KEY))
                .where("first_ts <= last_ts")
                .isEmpty()
            ):
                with_last_ts = salted_join(writes, last_timestamps, SERIES_KEY, "left")
                out_of_order = with_last_ts.where("ts <= last_ts")
                seen_ids = self._seen_ids(
                    project(out_of_order, "patient_id", part=to_utc_date("ts")), run
                )
                late_writes = out_of_order.join(seen_ids, "write_id", "anti")
                return with_last_ts.where(
                    "(ts <= last_ts) IS NOT TRUE"
                ), late_writes.select(writes.columns)
        return writes, writes.limit(0)


def _compute_final_states(writes: DataFrame) -> DataFrame:
    timeline = Timeline.of(writes, SERIES_KEY, ["ts"], version="write_id")
    tracked = tracking.track_series(timeline, ["value"], keep_state=True).rows
    return aggregate(
        tracked,
        SERIES_KEY,
        value_state="max(value_state)",
        last_ts="max(ts)",
        run_points="count(*)",
    )


def advance_series(spark: SparkSession, vital_points: str, output: str) -> DataFrame:
    """Update the stored trends and baselines with unprocessed points and return the state."""
    Folder(spark, resolve_ledger_path(spark, output, "series")).create()
    state_table = SeriesStateTable(spark, output)
    writes = read_parquet(spark, vital_points, schemas.VITAL_POINTS)
    if not state_table.has_seen(writes):
        state_table.advance(writes, state_table.next_run())
    return state_table.read()


def repair_series(spark: SparkSession, vital_points: str, output: str) -> DataFrame:
    """Update the stored trends and baselines, recompute the series with late points, and return the state.

    Unlike :func:`advance_series`, this requires ``vital_points`` to contain the full history.
    """
    advance_series(spark, vital_points, output)
    state_table = SeriesStateTable(spark, output)
    state_table.recompute(read_parquet(spark, vital_points, schemas.VITAL_POINTS))
    return state_table.read()
