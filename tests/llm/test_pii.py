"""Test PII detection and masking against reference regexes and co-occurrence counts. All PII here is synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pulseward.llm import pii, queries
from pulseward.llm.frames import text_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    load_sample_rows,
    sort_rows,
    sha256,
    with_clashing_columns,
)
from tests.support import data_dir

pytestmark = pytest.mark.side_by_side


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_query_matches_reference_on_sample_documents(spark):
    result = queries.detect_personal_data(spark, data_dir("sf0.01"))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    rows_by_id = {row.doc_id: row for row in result.collect()}
    sample_docs = load_sample_rows("documents", "sf0.01")
    assert len(rows_by_id) == len(sample_docs)
    for doc in sample_docs:
        spans, row = (
            sorted(plain_spans(doc["text"]), key=lambda span: span[0]),
            rows_by_id[doc["doc_id"]],
        )
        expected, counts = [
            f"{kind}:{start}:{end}" for start, end, kind in spans
        ], Counter(span[2] for span in spans)
        assert row[1:6] == (
            *(counts[kind] for kind in REFERENCE_DETECTORS),
            sha256(",".join(expected)),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == expected
        assert expected or not row.spans


def test_entities_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@.+- ()é😀0",
        "@b.c",
        "1.2.3.4",
        "255",
        "256",
        ".7",
        "0000000000001",
        "4111 1111 1111 1111",
        "+1 (555) 010-0000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    actual = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", pii.find_entities(col("text")))
        .collect()
    )
    assert [[span[:3] for span in spans] for _, spans in sorted(actual)] == list(
        map(plain_spans, texts)
    )


def test_disclosure_scores_match_reference_cooccurrence_counts(spark):
    rng, texts = random.Random(0), []
    for _ in range(300):
        people = rng.sample(range(12), rng.choice([0, 0, 1, 2]))
        words = [
            f"{person}x{rng.randrange(2)}name"
            for person in people + rng.sample(range(12), rng.random() < 0.2)
        ]
        texts.append(
            " ".join(
                [
                    *words,
                    *(f"p{person}@example.org" for person in people),
                    f"filler{rng.randrange(60)}",
                ]
            )
        )
    texts += texts[:40]

    def extract_terms(text):
        return {
            form for word in re.findall(r"\w+", text) for form in (word, f"{word[:3]}*")
        }

    entity_doc_freq = Counter(
        entity for text in texts for entity in set(re.findall(r"\S+@\S+", text))
    )
    term_doc_freq = Counter(term for text in texts for term in extract_terms(text))
    pairs = {
        text: [
            (entity, term)
            for entity in re.findall(r"\S+@\S+", text)
            for term in extract_terms(text)
        ]
        for text in texts
    }
    pair_counts = Counter(pair for text in texts for pair in pairs[text])
    support = Counter(sum(pairs.values(), []))
    expected = {}
    for text, text_pairs in pairs.items():
        for entity, term in text_pairs:
            prior = entity_doc_freq[entity] / len(texts)
            disclosure = math.log(
                pair_counts[entity, term] / term_doc_freq[term] / prior
            ) / -math.log(prior)
            if support[entity, term] >= 3 and disclosure >= 0.88:
                expected[text, term] = max(disclosure, expected.get((text, term), 0))

    docs = documents(spark, list(enumerate(texts)))
    result = pii.find_disclosing_terms(docs, threshold=0.88).join(
        docs.select(text_hash().alias("text_hash"), "text"), "text_hash"
    )
    assert expected and {
        (row.text, row.term): row.disclosure for row in result.collect()
    } == pytest.approx(expected)


def test_disclosing_terms_are_generalized_or_removed(spark):
    pii_texts = [
        f"{word} Marlowe Zyxt, é at mz@example.org" for word in ("Ask", "Tell", "Thank")
    ]
    duplicates = ["Quux once wrote from 10.0.0.1"] * 4
    clean = [
        f"{word} the market at é example org" for word in ("Ask", "Tell", "Thank") * 10
    ]
    result = (
        pii.sanitize(documents(spark, list(enumerate(pii_texts + duplicates + clean))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        *(f"{word} Mar* [REMOVED], é at [EMAIL]" for word in ("Ask", "Tell", "Thank")),
        *["Quux once wrote from [IP]"] * 4,
        *clean,
    ]


def test_masking_duplicate_texts_avoids_partition_skew(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # The name and email address are synthetic.
    texts = [
        f"{word} Zyxt at mz@example.org" for word in ["Tell", "Thank", *["Ask"] * 400]
    ]
    masked = pii.sanitize(
        documents(spark, list(enumerate(texts + ["Ask at example org"] * 800)))
    )
    partition_counts = masked.groupBy("text", spark_partition_id()).count().collect()
    duplicate_counts = [
        row["count"]
        for row in partition_counts
        if row.text == "Ask [REMOVED] at [EMAIL]"
    ]
    assert sum(duplicate_counts) == 400 and max(duplicate_counts) < 200


def test_fully_masks_document_with_thousands_of_emails(spark):
    contact_list = "\n".join(f"Name{i} user{i}@example.org" for i in range(3000))
    rows = [(version, f"{contact_list}\nversion {version}") for version in range(3)]
    rows += [(doc_id, f"version {doc_id % 3}") for doc_id in range(3, 30)]
    masked = pii.sanitize(documents(spark, rows)).where("doc_id = 0").first().text
    assert Counter(masked.split("\n")) == {"[REMOVED] [EMAIL]": 3000, "version 0": 1}


def test_sanitize_does_not_require_doc_id(spark):
    assert (
        pii.sanitize(documents(spark, [(1, "from 10.0.0.1")]).drop("doc_id"))
        .first()
        .text
        == "from [IP]"
    )


def test_handles_nulls_long_texts_overlaps_duplicates_and_column_collisions(spark):
    unchanged = [
        (None, None),
        (1, "a" * 300_000 + " @ " + "7" * 300_000 + " .1"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    changed = [
        (None, "\ufeff😀 +30569309025904 x", "\ufeff😀 [PHONE] x"),
        *[(2, "1.2.3.4@example.org 1.2.3.4", "[EMAIL] [IP]")] * 2,
        (3, "é 10.0.0.1 " * 20_000, "é [IP] " * 20_000),
        (4, "a@b" + ".c" * 50_000, "[EMAIL]"),
    ]
    docs = with_clashing_columns(
        documents(spark, unchanged + [row[:2] for row in changed])
    )
    result = [
        tuple(row.values()) for row in collect_and_check_passthrough(pii.sanitize(docs))
    ]
    assert sort_rows(result) == sort_rows(unchanged + [row[::2] for row in changed])


def test_handles_empty_input_and_entity_in_every_document(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []
    assert (
        pii.find_disclosing_terms(
            documents(spark, [(n, f"{n} name a@example.org") for n in range(4)])
        ).collect()
        == []
    )
