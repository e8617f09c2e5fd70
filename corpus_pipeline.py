"""Convert raw documents to token ids: quality filtering, near-deduplication, decontamination, PII masking, encoding.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` also contains the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the schema of ``docs``. Null or empty texts, null ids, duplicate rows
and extra columns are handled as documented by each stage's operator. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from pulseward.llm import bpe, decontamination, pii, quality, simhash
from pulseward.llm.frames import checkpoint, unique_column_name
from pulseward.llm.queries import TOKENIZER_FILE, read_training_labels
from pulseward.llm.tables import read_corpus_table
from pulseward.session import get_or_create_session
from pulseward.sources.scratch import scratch_scope


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled ``docs``. Keep all if none are labelled."""
    return quality.drop_low_quality(
        docs, quality.fit(docs, read_training_labels(spark, data_dir)), threshold=0.3
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII and the words that disclose it, but not secrets. Update any ``n_chars`` where the length changed."""
    if "n_chars" not in docs.columns:
        return pii.sanitize(docs)
    length_col = unique_column_name(docs, "length")
    n_chars = when(length("text") != col(length_col), length("text")).otherwise(
        col("n_chars")
    )
    return (
        pii.sanitize(docs.withColumn(length_col, length("text")))
        .withColumn("n_chars", n_chars)
        .drop(length_col)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids``, the round-tripped ``decoded`` text and ``n_tokens``."""
    encoded_df = bpe.encode(
        docs,
        bpe.BpeTokenizer(bpe.resolve_tokenizer_path(TOKENIZER_FILE)),
        decode_again=True,
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet for the next stage to read."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    with scratch_scope():
        run(get_or_create_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
