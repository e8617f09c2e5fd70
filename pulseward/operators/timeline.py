"""Ordered per-key processing that handles data skew by splitting hot keys across tasks.

A window partitioned by patient or device is the natural way to look at earlier rows, but one id can
hold a third of a table. A :class:`Timeline` counts the keys first. Non-hot keys get a plain window
and a single shuffle. The rows of a hot key are range-partitioned into consecutive slices. Each slice
gets its own window, and what it needs from the other slices comes from a one-row summary per slice.
The results are the same either way.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col
from pyspark.sql.types import StructType

from pulseward.functions.sql import last_non_null
from pulseward.relational import (
    aggregate,
    left_join_null_safe,
    derive,
    join_null_safe,
    get_latest_per_key,
    project,
)
from pulseward.sources.scratch import materialize, get_scratch_root
from pulseward.sources.tables import is_small

# Slice id: 0 for unsliced keys; otherwise unique, and ascending in a key's row order.
SLICE_COLUMN = "_slice"
# Flags for the first and the last row of a key or slice, used by folds.
IS_FIRST_COLUMN = "_opens"
IS_LAST_COLUMN = "_closes"

MIN_SLICE_SETTING = "spark.pulseward.minSliceRows"
_MIN_SLICE_ROWS = "100000"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SLICES_PER_PARTITION = 4
# Caps both the number of hot keys and of range boundaries, which bounds what is collected or broadcast.
MAX_SLICES = 32_768

_log = logging.getLogger(__name__)

Batch = dict[str, pa.Array]
Fold = Callable[[Iterator[Batch]], Iterator[list[pa.Array]]]


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated per slice and combined across slices.

    ``within`` runs over the rows of a slice, ``summary`` aggregates a slice to one value, ``across``
    runs over those values, and ``combine`` merges the two results. All four are SQL templates.
    """

    value: str
    within: str
    summary: str
    across: str
    combine: str = "coalesce({within}, {across})"


_FRAME_THROUGH_CURRENT_ROW = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
_FRAME_BEFORE_CURRENT_ROW = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_PREVIOUS_NON_NULL = "last({value}, true) " + _FRAME_BEFORE_CURRENT_ROW
_LAST_IN_SLICE = last_non_null("({value})", "{position}")


def latest(value: str) -> Scan:
    """Build a scan for the last non-null ``value`` up to and including the current row."""
    return Scan(
        value,
        "last({value}, true) " + _FRAME_THROUGH_CURRENT_ROW,
        _LAST_IN_SLICE,
        _PREVIOUS_NON_NULL,
    )


def previous_non_null(value: str) -> Scan:
    """Build a scan for the last non-null ``value`` before the current row."""
    return Scan(value, _PREVIOUS_NON_NULL, _LAST_IN_SLICE, _PREVIOUS_NON_NULL)


def next_non_null(value: str) -> Scan:
    """Build a scan for the first non-null ``value`` after the current row."""
    lead_expr = "lead({value}) IGNORE NULLS OVER ({window})"
    first_expr = "min_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)"
    return Scan(value, lead_expr, first_expr, lead_expr)


def running_sum(value: str) -> Scan:
    """Build a scan for the sum of ``value``, which must not be null, up to and including the current row."""
    sum_expr = "sum({value}) "
    return Scan(
        value,
        sum_expr + _FRAME_THROUGH_CURRENT_ROW,
        sum_expr,
        sum_expr + _FRAME_BEFORE_CURRENT_ROW,
        "{within} + coalesce({across}, 0)",
    )


def preceding_max(value: str) -> Scan:
    """Build a scan for the maximum ``value`` before the current row."""
    max_expr = "max({value}) " + _FRAME_BEFORE_CURRENT_ROW
    return Scan(
        value, max_expr, "max({value})", max_expr, "greatest({within}, {across})"
    )


def recent(value: str, count: int) -> Scan:
    """Build a scan that collects ``value``, which must not be null, from the last ``count`` rows, oldest first."""
    return Scan(
        value,
        within=f"collect_list({{value}}) OVER ({{window}} ROWS {count - 1} PRECEDING)",
        summary="max_by({within}, {position})",
        across=f"flatten(collect_list({{value}}) OVER ({{window}} ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING))",
        combine=f"reverse(slice(reverse(coalesce(concat({{across}}, {{within}}), {{within}})), 1, {count}))",
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by the ``order`` columns, ascending with nulls first."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        distinct: bool = False,
        version: str | None = None,
    ) -> "Timeline":
        """Build a timeline from ``df``, slicing hot keys.

        ``keys`` and ``order`` must uniquely identify a row. If the input has duplicates, pass ``distinct``;
        if it has updates, name the non-null ``version`` column to keep the highest version. For non-hot
        keys, deduplication reuses the timeline's own shuffle. Slices are materialized in the shared scratch
        directory, which is required at any input size, so that a job doesn't start to fail when a key grows.
        """
        get_scratch_root(df.sparkSession)
        timeline = cls(df, tuple(keys), tuple(order))
        if (
            not is_small(df)
            and (hot_keys := _find_hot_keys(df, timeline.keys)).num_rows
        ):
            timeline = timeline._sliced(hot_keys, distinct=distinct, version=version)
        return timeline._without_repeats(version) if distinct or version else timeline

    @property
    def hot_rows(self) -> DataFrame:
        """The rows of the sliced keys."""
        return self.rows.where(f"{SLICE_COLUMN} > 0")

    @property
    def _groups(self) -> tuple[str, ...]:
        return (*self.keys, SLICE_COLUMN) if self.is_sliced else self.keys

    @property
    def _position(self) -> str:
        return f"struct({', '.join(self.order)})"

    @property
    def _window(self) -> str:
        return (
            f"PARTITION BY {', '.join(self._groups)} ORDER BY {', '.join(self.order)}"
        )

    def result(self) -> DataFrame:
        """Return the rows as a plain DataFrame, without the slice column."""
        return self.rows.drop(SLICE_COLUMN) if self.is_sliced else self.rows

    def with_rows(self, df: DataFrame) -> "Timeline":
        """Return a copy of this timeline over ``df``, which must keep the key, order and slice columns."""
        return replace(self, rows=df)

    def split_by(self, *extra_keys: str) -> "Timeline":
        """Add partition keys while keeping the same slices, which needs no further shuffle."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def derive(self, **expressions: str) -> "Timeline":
        """Add or replace columns."""
        return self.with_rows(derive(self.rows, **expressions))

    def where(self, condition: str) -> "Timeline":
        """Filter rows by ``condition``; later scans only see the matching rows."""
        return self.with_rows(self.rows.where(condition))

    def scan(self, **scans: Scan) -> "Timeline":
        """Add or replace one column for each scan, all in one pass."""
        if not self.is_sliced:
            return self.derive(
                **{name: self._within(scan) for name, scan in scans.items()}
            )
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {SLICE_COLUMN}"
        across_exprs = {
            f"_across_{name}": scan.across.format(value=name, window=window)
            for name, scan in scans.items()
        }
        across_df = project(self._summaries(scans), *self._groups, **across_exprs)
        joined_df = left_join_null_safe(
            self._scanned_within(self.rows, scans), broadcast(across_df), self._groups
        )
        combine_exprs = {
            name: scan.combine.format(
                within=f"_within_{name}", across=f"_across_{name}"
            )
            for name, scan in scans.items()
        }
        return self.with_rows(
            derive(joined_df, **combine_exprs).drop(
                *across_exprs, *(f"_within_{name}" for name in scans)
            )
        )

    def fold(
        self, func: Fold, input_columns: Sequence[str], output_ddl: str
    ) -> "Timeline":
        """Add columns by applying a stateful Arrow function to the ordered rows, for recurrences.

        ``func`` receives a partition's ``input_columns`` batch by batch, so its memory doesn't grow with
        a key. It must reset its state at each row flagged by :data:`IS_FIRST_COLUMN`, and yield for each
        batch one array per column in ``output_ddl``. The other columns never leave the JVM. In a
        sliced timeline, the input columns must supply each slice's initial state.
        """
        boundary_flags = {
            IS_FIRST_COLUMN: f"lag(true) OVER ({self._window}) IS NULL",
            IS_LAST_COLUMN: f"lead(true) OVER ({self._window}) IS NULL",
        }
        sorted_df = derive(self.rows, **boundary_flags).sortWithinPartitions(
            *self._groups, *self.order
        )
        schema = StructType.fromDDL(output_ddl)
        input_names = [*boundary_flags, *input_columns]
        output_names = schema.fieldNames()

        def fold_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for arrays in func(dict(zip(input_names, batch)) for batch in batches):
                yield pa.StructArray.from_arrays(arrays, output_names)

        # Each result depends on the preceding rows, so filters must not be pushed down below the UDF.
        result_col = arrow_udf(fold_batches, schema).asNondeterministic()(*input_names)
        passthrough_expr = f"* EXCEPT ({IS_FIRST_COLUMN}, {IS_LAST_COLUMN}, _folded)"
        return self.with_rows(
            project(
                sorted_df.withColumn("_folded", result_col),
                passthrough_expr,
                "_folded.*",
            )
        )

    def _summaries(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row per slice of a hot key, with the summary that each scan passes to the other slices."""
        summary_exprs = {
            name: scan.summary.format(
                value=scan.value, within=f"_within_{name}", position=self._position
            )
            for name, scan in scans.items()
        }
        return aggregate(
            self._scanned_within(self.hot_rows, scans), self._groups, **summary_exprs
        )

    def _within(self, scan: Scan) -> str:
        return scan.within.format(value=scan.value, window=self._window)

    def _scanned_within(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        return derive(
            df,
            **{f"_within_{name}": self._within(scan) for name, scan in scans.items()},
        )

    def _without_repeats(self, version: str | None) -> "Timeline":
        window = f"{self._window}, {version}" if version else self._window
        flagged_df = derive(
            self.rows,
            _repeated=f"lead({self._position}) OVER ({window}) = {self._position}",
        )
        # Slices are already deduplicated. Stating that in the filter lets Spark prune this window from slice summaries.
        keep_condition = (
            f"{SLICE_COLUMN} > 0 OR _repeated IS NOT TRUE"
            if self.is_sliced
            else "_repeated IS NOT TRUE"
        )
        return self.with_rows(flagged_df.where(keep_condition).drop("_repeated"))

    def _sliced(
        self, hot_keys: pa.Table, *, distinct: bool, version: str | None
    ) -> "Timeline":
        num_ranges = math.ceil(sum(hot_keys["_slices"].to_pylist()))
        _log.info(
            "cutting %d hot values of %s into %d ranges",
            hot_keys.num_rows,
            ", ".join(self.keys),
            num_ranges,
        )
        key_ids = pa.array(range(1, hot_keys.num_rows + 1), pa.int32())
        hot_key_lookup = hot_keys.select(self.keys).append_column("_hot_no", key_ids)
        tagged_df = left_join_null_safe(
            self.rows,
            broadcast(self.rows.sparkSession.createDataFrame(hot_key_lookup)),
            self.keys,
        )
        # The join determines which rows are hot; the extra filter on the leading key is pushed down to the scan.
        leading_key = col(self.keys[0])
        hot_df = tagged_df.where(
            leading_key.isin(hot_keys[0].unique().to_pylist()) | leading_key.isNull()
        ).where("_hot_no > 0")
        dedup_keys = ["_hot_no", *self.keys, *self.order]
        if version:
            hot_df = get_latest_per_key(hot_df, dedup_keys, version)
        elif distinct:
            hot_df = hot_df.dropDuplicates(dedup_keys)
        # Key id and partition id are both non-decreasing along the sorted rows, so their sum identifies a
        # slice. Range boundaries are resampled on every evaluation, so the slices are materialized.
        partitioned_df = hot_df.repartitionByRange(num_ranges, "_hot_no", *self.order)
        sliced_df = materialize(
            derive(partitioned_df, **{SLICE_COLUMN: "_hot_no + spark_partition_id()"}),
            "slices",
        )
        unsliced_df = derive(tagged_df.where("_hot_no IS NULL"), **{SLICE_COLUMN: "0"})
        return replace(
            self,
            rows=unsliced_df.unionByName(sliced_df).drop("_hot_no"),
            is_sliced=True,
        )


def attach_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Join like ``left_join_null_safe``, salting ``df`` by ``salt_columns`` to handle arbitrarily skewed keys.

    Lookup rows are replicated only for the salts that occur, and a small input is not salted.
    """
    if is_small(df):
        return left_join_null_safe(df, lookup_df, keys)
    num_salts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted_df = derive(
        df, _salt=f"pmod(xxhash64({', '.join(salt_columns)}), {num_salts})"
    )
    # Use a sort-merge join: both sides grow with the input, however small their compressed files make them look.
    replicated_df = join_null_safe(
        salted_df.select(*keys, "_salt").distinct().hint("merge"), lookup_df, keys
    )
    return left_join_null_safe(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: tuple[str, ...]) -> pa.Table:
    """Return the keys with more rows than fit in one slice, and how many ``_slices`` each fills.

    A slice is a fixed fraction of all rows, so the number of such keys is bounded for any input.
    """
    get_conf = df.sparkSession.conf.get
    num_partitions = int(
        get_conf(_INITIAL_PARTITIONS_SETTING, None)
        or get_conf("spark.sql.shuffle.partitions")
    )
    target_slices = min(num_partitions * _SLICES_PER_PARTITION, MAX_SLICES)
    key_counts_df = aggregate(df, keys, _size="count(*)")
    slice_size_df = project(
        key_counts_df,
        f"greatest(sum(_size) / {target_slices}, {int(get_conf(MIN_SLICE_SETTING, _MIN_SLICE_ROWS))})",
    )
    return (
        key_counts_df.withColumn("_slices", col("_size") / slice_size_df.scalar())
        .where("_slices > 1")
        .toArrow()
    )
