"""Top-N selection that returns the first page of rows for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulseward.relational import aggregate, derive

_SALT_BUCKETS = 1024
# Config key for the largest window limit that Spark applies per task before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    *,
    size: int,
    row_id: str,
    number: str,
) -> DataFrame:
    """Return the first ``size`` rows per key by the SQL ``order_by``, with a 1-based row number in ``number``.

    ``total_entries`` is the key's row count before the limit, and is null for a null key. Each task applies
    the limit before the shuffle, which reduces skew from hot keys. Spark only does this for small limits;
    for larger ones, each key is salted by its ``row_id`` column and each salt bucket is limited first.
    """

    def limit_per_group(candidates_df: DataFrame, *partition_by: str) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
        return derive(candidates_df, **{number: row_number_expr}).where(
            f"{number} <= {size}"
        )

    totals_df = aggregate(df, keys, total_entries="count(*)")
    if size > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = limit_per_group(df, *keys, f"pmod(xxhash64({row_id}), {_SALT_BUCKETS})")
    return limit_per_group(df, *keys).join(totals_df, list(keys), "left")
