"""Report queries for the corpus operators. Most take ``(spark, data_dir)`` and read a directory of tables.

They return one small row per input row, with digests in place of full texts, so that two runs or two
versions of a corpus are cheap to compare. Call the operators directly to get the texts.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from pulseward.llm import (
    bpe,
    decontamination,
    neighbours,
    periodic_runs,
    pii,
    prefix_trie,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from pulseward.llm.tables import read_corpus_table

TOKENIZER_FILE = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents outside the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 13-word sequences that appear in an earlier document."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir), window=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256_column(_normalize_whitespace(), "kept"),
        "longest_repeat",
    )


def deduplicate_byte_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicated 200-byte substrings, including their first occurrences."""
    return suffix_dedup.remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=200, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256_column(col("kept_bytes"), "kept"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout set's labels."""
    docs = _read_documents(spark, data_dir)
    scored = quality.classify(
        docs, quality.fit(docs, read_training_labels(spark, data_dir)), threshold=0.3
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def round_trip_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer(
        bpe.resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return bpe.encode(
        _read_documents(spark, data_dir), tokenizer, decode_again=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256_column(concat_ws(" ", col("token_ids").cast("array<string>")), "ids"),
        _sha256_column(col("decoded"), "decoded"),
    )


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 20 == 0), k=20
    )


def measure_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from the benchmark, and report the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(
        _read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_column(array_join("item_ids", ","), "items"),
        "contaminated",
        "longest_match",
    )


def detect_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or phrases that disclose it."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.DETECTORS
        ),
        _sha256_column(format_spans(filter_spans_by_kind(*pii.DETECTORS)), "base"),
        format_spans(col("spans")).alias("spans"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Report each document's count of periodic runs of 12+ words, its longest run, and a digest of the collapsed text."""
    ranked_runs = transform(
        "runs", lambda run: struct((-run["length"]).alias("order"), run.alias("run"))
    )
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = periodic_runs.collapse_runs(docs.select("doc_id", "text"), min_words=12)
    return collapsed.withColumn("longest", array_min(ranked_runs)["run"]).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        _sha256_column(array_join(run_lines, ""), "runs"),
        _sha256_column(_normalize_whitespace(), "collapsed"),
    )


def summarize_trie(trie: prefix_trie.Trie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the ids of the conversations that end there."""
    node_key = list(prefix_trie.NODE_KEY)
    id_lists = trie.endings.select(
        *node_key,
        "part",
        array_join(col("members").cast("array<string>"), ",").alias("ids"),
    )
    sorted_id_lists = id_lists.repartition(*node_key).sortWithinPartitions(
        *node_key, "part"
    )
    digests = sorted_id_lists.mapInArrow(
        _digest_endings, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _digest_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each node's id lists through SHA-256 without holding them all in memory; partial hashes can't be merged."""

    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), parts in groupby(rows, itemgetter("conv_id", "depth")):
            digest = hashlib.sha256(next(parts)["ids"].encode())
            for part in parts:
                digest.update(f",{part['ids']}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    for rows in batched(iter_digests(), 10_000):
        yield pa.RecordBatch.from_pylist(rows)


def _normalize_whitespace() -> Column:
    return trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256_column(text: Column, alias_prefix: str) -> Column:
    return sha2(text, 256).alias(f"{alias_prefix}_sha256")
