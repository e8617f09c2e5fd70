"""A persistent index of every ID a stream has seen, for deduplication without in-memory state.

IDs are stored in a table partitioned into *generations* of bounded size. Each generation has a blocked
Bloom filter (Putze et al., 2007) using four bytes per ID, stored as a table of 256-bit blocks merged with
``bit_or``. Each batch joins its IDs to their blocks and looks up only the possible matches, in only the
generations that matched. A new ID therefore rarely needs a lookup, and false positives never affect results.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from pulseward.plans.runs import Action
from pulseward.relational import derive, get_latest_per_key, project
from pulseward.sources.scratch import materialize_if_large
from pulseward.sources.stores import MergeOnReadTable

IDENTITY_COLUMN = "identity"

_BLOOM_WORD_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")
# With three bits set per word, a full filter has a false positive rate of about 1 in 70,000.
_IDS_PER_BLOCK = 8


class SeenIdIndex:
    """An index of rows keyed by the string column ``identity``. ``extra_keys`` allow multiple rows per ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *extra_keys: str,
        buckets: int | None = None,
    ):
        self.rows = MergeOnReadTable(
            spark,
            f"{path}/rows",
            [IDENTITY_COLUMN, *extra_keys],
            "generation",
            buckets=buckets,
        )
        self.filters = MergeOnReadTable(
            spark,
            f"{path}/filters",
            ["block", "generation"],
            "generation",
            buckets=buckets,
            merge="bit_or({})".format,
        )

    def candidates(self, ids_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Pair each ID with the generations (as ``part``) that may contain it. Return None if the index is empty."""
        filter_sizes = {
            _num_bloom_blocks(int(generation))
            for generation in self.filters.parts(batch_id)
        }
        if not filter_sizes:
            return None
        probes_df = project(
            ids_df,
            IDENTITY_COLUMN,
            block=f"explode(array({', '.join(map(_bloom_block_sql, filter_sizes))}))",
        )
        blocks_df = self.filters.lookup(probes_df.select("block"), before=batch_id)
        might_contain = " AND ".join(
            f"{_bloom_mask_sql(word)} & ~{word} = 0" for word in _BLOOM_WORD_COLUMNS
        )
        return project(
            probes_df.distinct().join(blocks_df, "block").where(might_contain),
            IDENTITY_COLUMN,
            part="generation",
        )

    def find(self, ids_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the latest rows stored for these IDs before ``batch_id``, or None if the index is empty."""
        if (candidates_df := self.candidates(ids_df, batch_id)) is None:
            return None
        matched_df = self.rows.lookup(
            materialize_if_large(candidates_df, "hits"), before=batch_id
        )
        return get_latest_per_key(matched_df, self.rows.keys, "generation").drop(
            "generation"
        )

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per ID not seen in an earlier batch. Rows that share an ID must be exact duplicates."""
        seen_df = self.find(df, batch_id)
        deduplicated_df = df.dropDuplicates([IDENTITY_COLUMN])
        return (
            deduplicated_df
            if seen_df is None
            else deduplicated_df.join(seen_df, IDENTITY_COLUMN, "anti")
        )

    def first_deliveries(
        self, df: DataFrame, batch_id: int, order_expr: str
    ) -> DataFrame:
        """Return each ID's first row by ``order_expr``, unless an earlier batch had one that sorts no later.

        If the index is not empty, ``displaces`` holds the stored row of the delivery being superseded. The
        stored rows must include the columns that ``order_expr`` references.
        """
        # Spark reduces each task's rows to one per ID before the shuffle, without copying them into a buffer.
        ranked_df = derive(
            df,
            _delivery=f"row_number() OVER (PARTITION BY {IDENTITY_COLUMN} ORDER BY {order_expr})",
        )
        first_df = ranked_df.where("_delivery = 1").drop("_delivery")
        seen_df = self.find(df, batch_id)
        if seen_df is None:
            return first_df
        previous_df = project(
            seen_df,
            IDENTITY_COLUMN,
            _counted=order_expr,
            displaces=f"struct({', '.join(seen_df.columns)})",
        )
        return (
            first_df.join(previous_df, IDENTITY_COLUMN, "left")
            .where(f"({order_expr} >= _counted) IS NOT TRUE")
            .drop("_counted")
        )

    def writes(self, df: DataFrame, batch_id: int) -> list[Action]:
        """Return actions that add ``df`` (one row per key) to the current generation, or to new ones on overflow."""

        def assign_generations() -> tuple[DataFrame, dict[str, int]]:
            generations, filled = _allocate_generations(
                df.count(), **self.rows.notes(batch_id)
            )
            generation_expr = f"{generations[0]} + int(pmod(xxhash64('generation', {IDENTITY_COLUMN}), {len(generations)}))"
            return derive(df, generation=generation_expr), {
                "current": generations[-1],
                "filled": filled,
            }

        def upsert_rows() -> None:
            assigned_df, metadata = assign_generations()
            self.rows.upsert(assigned_df, batch_id, **metadata)

        def update_bloom_filters() -> None:
            assigned_df, metadata = assign_generations()
            masks = {word: _bloom_mask_sql(word) for word in _BLOOM_WORD_COLUMNS}
            blocks_df = project(
                assigned_df,
                "generation",
                block=_bloom_block_sql(_num_bloom_blocks(metadata["current"])),
                **masks,
            )
            self.filters.upsert(self.filters.combine(blocks_df), batch_id)

        return [upsert_rows, update_bloom_filters]


def _num_bloom_blocks(generation: int) -> int:
    """Return a generation's block count. Capacity grows 4x from 65,536 to 268M IDs, so small streams get small filters."""
    return 1 << min(13 + 2 * generation, 25)


def _allocate_generations(
    count: int, current: int = 0, filled: int = 0
) -> tuple[range, int]:
    """Return the generations to distribute ``count`` new IDs across, and the resulting ID count of the last one."""
    while filled + count > _IDS_PER_BLOCK * _num_bloom_blocks(current) and (
        filled or _num_bloom_blocks(current) < _num_bloom_blocks(current + 1)
    ):
        current, filled = current + 1, 0
    num_generations = max(
        math.ceil(count / (_IDS_PER_BLOCK * _num_bloom_blocks(current))), 1
    )
    return range(current, current + num_generations), filled + math.ceil(
        count / num_generations
    )


def _bloom_block_sql(blocks: int) -> str:
    """Return SQL for an ID's block number in a filter of this size. Block numbers never overlap across sizes."""
    return f"{blocks} + pmod(xxhash64('block', {IDENTITY_COLUMN}), {blocks})"


def _bloom_mask_sql(word: str) -> str:
    bit_positions = (
        f"int(shiftright(xxhash64('{word}', {IDENTITY_COLUMN}), {6 * bit}) & 63)"
        for bit in range(3)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"
