"""Test the DataFrame helpers shared by the corpus operators."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pulseward.llm import frames
from pulseward.sources.scratch import materialize


def get_compression_codec(materialized_df: DataFrame) -> str:
    return (
        pq.read_metadata(urlparse(materialized_df.inputFiles()[0]).path)
        .row_group(0)
        .column(0)
        .compression
    )


def test_checkpoint_codec_does_not_affect_concurrent_writes(spark, monkeypatch):
    df = spark.range(10, numPartitions=1)
    concurrent_outputs = []

    def materialize_with_concurrent_write(*args, **kwargs):
        concurrent_outputs.append(materialize(df, "other"))
        return materialize(*args, **kwargs)

    monkeypatch.setattr(frames, "materialize", materialize_with_concurrent_write)
    assert get_compression_codec(frames.checkpoint(df, "own")) == "ZSTD"
    assert get_compression_codec(concurrent_outputs[0]) == "SNAPPY"
