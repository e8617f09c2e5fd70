"""DataFrame helpers shared by the corpus operators."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from pulseward.session import set_defaults
from pulseward.sources.scratch import materialize

# Composite key that distinguishes input rows with the same id but different text.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Shuffle files are unused once a job's result is materialized, so delete them without waiting for garbage collection.
_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def clean_text_column(column: str = "text") -> Column:
    """Cast a column to string, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_hash() -> Column:
    """Return the hash of the ``text`` column, treating null as an empty string."""
    return xxhash64(coalesce(col("text").cast("string"), lit("")))


def document_key_columns() -> list[Column]:
    """Return the column expressions for :data:`DOCUMENT_KEY`."""
    return [col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")]


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{stem}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add or replace one column for each field of ``struct``, evaluating the struct only once."""
    temp_col = unique_column_name(rows, "fields")
    struct_df = rows.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``results`` onto ``docs``. ``results`` must be unique on :data:`DOCUMENT_KEY`."""
    temp_col = unique_column_name(docs, "result")
    result_struct = col(temp_col)
    join_condition = col("doc_id").cast("long").eqNullSafe(result_struct["doc_id"]) & (
        text_hash() == result_struct["text_hash"]
    )
    joined_df = docs.join(
        results.select(F.struct("*").alias(temp_col)), join_condition, how
    )
    return joined_df.withColumns(
        {
            name: result_struct[name]
            for name in results.columns
            if name not in DOCUMENT_KEY
        }
    ).drop(temp_col)


def checkpoint(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and clean up the upstream shuffle files.

    Spark's shuffle cleanup setting is session-wide. If jobs share a session, set it explicitly so it is not toggled here.
    """
    spark = rows.sparkSession
    applied_keys = set_defaults(spark, _CHECKPOINT_SETTINGS)
    try:
        return materialize(rows, purpose, compression="zstd")
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


class _PickleByValue:
    """Wrapper that serializes a value with its class definitions and unpickles as the original value."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size without requiring this package to be installed on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
