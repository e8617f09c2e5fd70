"""Helpers for the DataFrame operations the operators share, using named SQL expressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, then the named expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(expressions))


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. An expression may reference a column added earlier in the same call."""
    replaced_columns = ", ".join(
        f"`{name}`" for name in rows.columns if name in expressions
    )
    return project(
        rows,
        f"* EXCEPT ({replaced_columns})" if replaced_columns else "*",
        **expressions,
    )


def with_expensive_column(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that is expensive to compute, such as a parsed document.

    Predicate pushdown copies an ordinary column's expression into any filter that references it.
    Filters on a generator's output are not pushed down, so ``explode`` ensures it is evaluated exactly once.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS `{name}`")


def aggregate(rows: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by ``keys``, which are columns or aliased expressions, and compute named aggregates."""
    return rows.groupBy(*map(expr, keys)).agg(
        *map(expr, _alias_expressions(expressions))
    )


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union by column name, filling missing columns with null and skipping ``None`` inputs."""
    non_null_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        non_null_dfs,
    )


def left_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys`` using null-safe equality."""
    return join_null_safe(rows, other, keys, "left")


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``rows``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return rows.join(other.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key, salting the join key to handle skew.

    The salt is a hash of the whole row, which spreads a hot key across partitions. Lookup rows are
    replicated only for the salts that occur, so rare keys add no replication overhead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), lit(num_salts)))
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(lookup_df, keys)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def get_latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key, using partial aggregation before the shuffle."""
    aggregations = {
        name: f"max_by({name}, {version})" for name in rows.columns if name not in keys
    }
    return aggregate(rows, keys, **aggregations)
