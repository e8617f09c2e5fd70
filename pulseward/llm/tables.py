"""Read the tables of a corpus directory and validate their required columns."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.sources.tables import table_path

# Columns required by the queries and the pipeline. Additional columns are allowed.
TABLE_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in :data:`TABLE_COLUMNS` in full, raising ``ValueError`` if required columns are missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    if missing_columns := [
        column for column in TABLE_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(
            f"{table_path(data_dir, name)} lacks the columns {', '.join(missing_columns)}"
        )
    return df
