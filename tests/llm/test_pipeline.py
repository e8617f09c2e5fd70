"""Test the corpus pipeline end to end on a synthetic corpus with one injected case per stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pulseward.llm import bpe, queries
from tests.llm.support import CLASHING_COLUMNS, collect_and_check_passthrough, prose

pytestmark = pytest.mark.side_by_side


def write_corpus(corpus_dir, docs, labels, benchmark_items):
    def write_table(name, rows, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")

    rows = [
        (doc_id, text, None, text and len(text) or None, *CLASHING_COLUMNS)
        for doc_id, text in docs
    ]
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, pa.string())
    write_table(
        "documents",
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        n_chars=pa.int64(),
        **extra_columns,
    )
    write_table("labels", labels, doc_id=pa.int64(), quality=pa.int32())
    write_table("benchmark", benchmark_items, item_id=pa.int64(), text=pa.string())
    return str(corpus_dir)


def test_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    question = prose(rng, 25)
    email_body = prose(rng, 40)
    clean = {doc_id: prose(rng, 60) for doc_id in range(100)} | {
        None: prose(rng, 60),
        400: prose(rng, 50_000),
    }
    low_quality = {
        doc_id: prose(rng, 60).replace(" ", "### ") for doc_id in range(100, 150)
    }
    duplicates = [
        (200, clean[1]),
        (201, clean[2].replace(" ", "\n")),
        (3, clean[3]),
        (401, f"{clean[400]} more"),
    ]
    injected = [
        (300, f"{prose(rng, 30)} {question}"),
        (301, f"{email_body} someone@example.org"),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(10, 140)]
    corpus_dir = write_corpus(
        tmp_path,
        [*clean.items(), *low_quality.items(), *duplicates, *injected],
        labels,
        [(1, question)],
    )

    result = collect_and_check_passthrough(corpus_pipeline.run(spark, corpus_dir))
    assert len(result) == len(clean) + 1
    assert {row["doc_id"]: row["text"] for row in result} == clean | {
        301: f"{email_body} [EMAIL]"
    }
    reference_tokenizer = Tokenizer.from_file(
        bpe.resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    for row in result:
        assert list(row) == [
            "doc_id",
            "text",
            "lang",
            "n_chars",
            "token_ids",
            "decoded",
            "n_tokens",
        ]
        assert row["n_chars"] == len(row["text"])
        assert (
            row["token_ids"]
            == reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    ("docs", "kept"),
    [([], []), ([(1, None), (2, ""), (None, None)], [(1, None, 0)])],
    ids=["empty", "blank"],
)
def test_handles_empty_or_blank_corpus_without_labels_or_benchmark(
    spark, tmp_path, docs, kept
):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, docs, [], []))
    assert (
        list(map(tuple, result.select("doc_id", "text", "n_tokens").collect())) == kept
    )
