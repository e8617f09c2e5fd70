"""Pack each key's rows into tiles of bounded size, so that a hot key can be spread across any number of tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from pulseward.llm.arrays import to_list_array, changes
from pulseward.llm.frames import checkpoint


def pack_tiles(
    df: DataFrame, key: str, secondary_key: str, max_tile_rows: int
) -> DataFrame:
    """Return one checkpointed row per tile: its integer ``key``, a unique ``tile`` id, and each other column as an array.

    Range partitioning by ``key`` and ``secondary_key`` keeps partitions balanced regardless of key skew.
    """
    value_dtypes = {name: dtype for name, dtype in df.dtypes if name != key}

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy()
            row_indices = np.arange(batch.num_rows)
            index_within_key = row_indices - np.maximum.accumulate(
                np.where(changes(keys), row_indices, 0)
            )
            starts = np.flatnonzero(index_within_key % max_tile_rows == 0)
            offsets = np.append(starts, batch.num_rows)
            yield pa.record_batch(
                {
                    key: keys[starts],
                    **{
                        name: to_list_array(batch[name], offsets)
                        for name in value_dtypes
                    },
                }
            )

    schema = ", ".join(
        [
            f"{key} long",
            *(f"{name} array<{dtype}>" for name, dtype in value_dtypes.items()),
        ]
    )
    tiles = (
        df.repartitionByRange(key, secondary_key)
        .sortWithinPartitions(key, secondary_key)
        .mapInArrow(split_into_tiles, schema)
    )
    return checkpoint(tiles.withColumn("tile", monotonically_increasing_id()), "tiles")


def join_tile_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join the ``left_tile`` and ``right_tile`` ids in ``pairs`` to their tiles, returned as structs ``left`` and ``right``.

    The pairs are partitioned by tile rather than by key.
    """
    for side, tiles in (("left", left), ("right", right)):
        side_df = tiles.select(
            col("tile").alias(f"{side}_tile"), struct("*").alias(side)
        )
        pairs = pairs.join(side_df.hint("merge"), f"{side}_tile")
    return pairs.select("left", "right")
