"""Batch and streaming readers that apply each table's declared schema."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseward import schemas
from pulseward.sources.folders import Folder
from pulseward.sources.outputs import SnapshotTable

SMALL_INPUT_SETTING = "spark.pulseward.smallInputBytes"
_SMALL_INPUT_BYTES = 8 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the declared columns from a Parquet file, directory or glob, or from a job's latest snapshot.

    Raises ``ValueError`` if a column is missing, since Spark would silently fill it with nulls.
    """
    snapshot = SnapshotTable(spark, path)
    if batch_ids := snapshot.batches():
        path = snapshot.batch_path(batch_ids[-1])
    expected_columns = StructType.fromDDL(schema).names
    try:
        actual_columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        # An empty output may have no data file to infer the schema from.
        is_empty = all(
            "=" in name or name[0] in "._" for name in Folder(spark, path).names()
        )
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not is_empty:
            raise
        actual_columns = expected_columns
    if missing_columns := [
        name for name in expected_columns if name not in actual_columns
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return spark.read.schema(schema).parquet(path).selectExpr(expected_columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`pulseward.schemas.TABLES` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are small enough for a single task, without triggering a Spark job.

    Sources of unknown size count as large.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(_SMALL_INPUT_BYTES))
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return not df.isStreaming and sum(sizes) < threshold_bytes


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive parsing. Large inputs already have enough partitions."""
    if is_small(df):
        return df.repartition(min(df.sparkSession.sparkContext.defaultParallelism, 16))
    return df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small input to one partition so aggregations and windows need no shuffle. Large inputs are unchanged."""
    return df.coalesce(1) if is_small(df) else df
