"""Mask personal data (PII) and the terms that disclose it (Sánchez and Batet, JASIST 2016).

Regular expressions detect the protected entities: email addresses, IP addresses, card and phone numbers.
Masking an entity is not enough if nearby words, such as its owner's name, occur almost exclusively
with it. With probabilities estimated as fractions of all documents, a term ``t`` discloses

    PMI(e, t) / IC(e) = log(p(e | t) / p(e)) / -log p(e)

of the information in an entity ``e``: 0 if they are independent, and 1 if ``t`` implies ``e``.
A term that reaches the threshold is generalized to a prefix, or removed if the prefix also reaches
it. Passwords, keys and other secrets are not detected.

The module uses only built-in DataFrame functions. Only documents that contain an entity are shuffled,
and duplicate texts are salted by ``doc_id``, if that column exists, to avoid skew.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    forall,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from pulseward.llm.frames import (
    checkpoint,
    text_hash,
    clean_text_column,
    unique_column_name,
)
from pulseward.llm.spans import (
    count_less_than,
    find_match_spans,
    let,
    prefix_scan,
    span,
    replace_spans,
)
from pulseward.relational import salted_join

TERM_KIND = "term"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_GENERALIZED_PREFIX_LENGTH = 3
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"


class EntityDetector(NamedTuple):
    """Detection rules for one kind of entity.

    ``clue`` is a cheap prefilter on the text, ``pattern`` is the regex, ``valid`` validates a match,
    and ``identity`` normalizes it to its canonical form.
    """

    clue: Callable[[Column], Column]
    pattern: str
    valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        addends = transform(
            reversed_digits,
            lambda digit, i: when((i % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(
                digit
            ),
        )
        return length(digits).between(14, 19) & (
            aggregate(addends, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(value), passes_luhn)


# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic
# backtracking and stack overflows on very long sequences of letters or digits.
DETECTORS = {
    "email": EntityDetector(
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    "ip": EntityDetector(
        lambda text: text.rlike(r"\.[0-9]"),
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        lower,
    ),
    "card": EntityDetector(
        lambda text: text.rlike("[0-9]"),
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _is_card_number,
        _extract_digits,
    ),
    "phone": EntityDetector(
        lambda text: text.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
}
SPAN_KINDS = (*DETECTORS, TERM_KIND)


def find_entities(text: Column) -> Column:
    """Return the spans of the protected entities in a non-null text, with their ``kind`` and normalized ``entity``.

    Each kind is matched independently, leftmost first. If a match fails validation, shorter matches are not tried.
    """

    def detect_kind(bound_text: Column, kind: str, detector: EntityDetector) -> Column:
        def to_span(match: Column) -> Column:
            return span(
                match["start"],
                match["end"],
                kind=lit(kind),
                entity=detector.identity(match["value"]),
            )

        valid_matches = F.filter(
            find_match_spans(bound_text, detector.pattern),
            lambda match: detector.valid(match["value"]),
        )
        return when(
            detector.clue(bound_text), transform(valid_matches, to_span)
        ).otherwise(array())

    def detect_all_kinds(bound_text: Column) -> Column:
        spans = concat(
            *(
                detect_kind(bound_text, kind, detector)
                for kind, detector in DETECTORS.items()
            )
        )
        return when(bound_text.rlike("[0-9@]"), spans).otherwise(array())

    return let(text, detect_all_kinds)


def find_personal_data(
    docs: DataFrame, threshold: float = 0.9, min_support: int = 3
) -> DataFrame:
    """Add a ``spans`` column with the protected entities and the terms that disclose an entity in the same document.

    Each span has ``start``, ``end``, a ``kind`` from :data:`SPAN_KINDS` and a ``replacement``. Spans are
    sorted by start and then by kind, and only spans of different entities can overlap. A document without
    entities has no spans, and one with thousands takes about O(n log n) time. See
    :func:`find_disclosing_terms` for the parameters.
    """
    annotated, spans_col = _with_spans(docs, threshold, min_support)
    return annotated.withColumn("spans", col(spans_col)).drop(spans_col)


def sanitize(
    docs: DataFrame, threshold: float = 0.9, min_support: int = 3
) -> DataFrame:
    """Mask the spans that :func:`find_personal_data` finds in ``text``. Other texts, including nulls, are unchanged."""
    annotated, spans_col = _with_spans(docs, threshold, min_support)
    masked_text = when(
        size(spans_col) > 0, replace_spans(clean_text_column(), col(spans_col))
    ).otherwise(col("text"))
    return annotated.withColumn("text", masked_text).drop(spans_col)


def find_disclosing_terms(
    docs: DataFrame, threshold: float = 0.9, min_support: int = 3
) -> DataFrame:
    """Return each ``term`` of a text (``text_hash``) whose ``disclosure`` of one of its entities is at least ``threshold``.

    Terms are lowercased alphanumeric tokens and their generalizations, such as ``smi*``. Probabilities
    count every row of ``docs``. Because any rare word appears to imply whatever it co-occurs with, a term
    must co-occur with the entity in at least ``min_support`` distinct texts. An entity that is in every
    document carries no information, so no term discloses it.
    """
    return _compute_disclosures(
        docs, _get_texts_with_entities(docs), threshold, min_support
    )


def _salted_key(docs: DataFrame) -> Column:
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(
        xxhash64("doc_id" if "doc_id" in docs.columns else lit(0)), lit(n_salts)
    )
    return struct(text_hash().alias("text_hash"), salt.alias("salt"))


def _get_texts_with_entities(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text that has ``entities``, with its ``terms``, row ``count`` and ``salts``."""
    entities = array_distinct(find_entities(clean_text_column())["entity"])
    annotated = docs.select(
        _salted_key(docs).alias("key"),
        "text",
        explode(array(entities)).alias("entities"),
    )
    texts = annotated.where(size("entities") > 0).groupBy(
        "key.text_hash", "entities", "text"
    )
    texts = texts.agg(count("*").alias("count"), collect_set("key.salt").alias("salts"))
    return checkpoint(
        texts.withColumn("terms", _extract_terms(clean_text_column())).drop("text"),
        "carriers",
    )


def _compute_disclosures(
    docs: DataFrame, pii_texts: DataFrame, threshold: float, min_support: int
) -> DataFrame:
    n_docs = docs.count()
    mentions = checkpoint(
        _build_entity_mentions(pii_texts, n_docs, min_support), "mentions"
    )

    doc_frequencies = docs.select(
        explode(_extract_terms(clean_text_column())).alias("term")
    ).groupBy("term")
    doc_frequencies = doc_frequencies.agg(count("*").alias("term_docs"))
    text_terms = pii_texts.join(mentions, "text_hash", "semi").select(
        "text_hash", "count", explode("terms").alias("term")
    )
    # Before pairing, prune terms that would stay below the threshold even if all these occurrences were with one entity.
    upper_bounds = text_terms.groupBy("term").agg(
        F.sum("count").alias("together"), count("*").alias("texts")
    )
    upper_bounds = upper_bounds.where(col("texts") >= min_support).join(
        doc_frequencies, "term"
    )
    min_confidence = (max(min_support, 1) / max(n_docs, 1)) ** max(1 - threshold, 0)
    candidate_terms = upper_bounds.where(
        col("together") + 0.5 >= col("term_docs") * min_confidence
    ).select("term", "term_docs")
    pairs = checkpoint(
        salted_join(text_terms, candidate_terms, "term").join(mentions, "text_hash"),
        "pairs",
    )

    pairs = pairs.withColumn(
        "pair", struct("entity", "term", "entity_docs", "term_docs")
    )
    cooccurrences = pairs.groupBy("pair").agg(
        F.sum("count").alias("together"), count("*").alias("texts")
    )
    information_content = log(n_docs / col("pair.entity_docs"))
    disclosure = 1 + log(col("together") / col("pair.term_docs")) / information_content
    scored_pairs = cooccurrences.where(col("texts") >= min_support).select(
        "pair", disclosure.alias("disclosure")
    )
    disclosing_pairs = salted_join(
        pairs.select("text_hash", "pair"),
        scored_pairs.where(col("disclosure") >= threshold),
        "pair",
    )
    return disclosing_pairs.groupBy("text_hash", "pair.term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _build_entity_mentions(
    pii_texts: DataFrame, n_docs: int, min_support: int
) -> DataFrame:
    """Return the (text, entity) pairs for entities that can be disclosed.

    Entities that occur in exactly the same texts have the same statistics and are merged. This keeps
    copies of a contact directory from cross joining its thousands of addresses with all of its words.
    """
    text_entities = pii_texts.select(
        "text_hash", "count", explode("entities").alias("value")
    )
    entities = text_entities.groupBy("value").agg(
        bit_xor("text_hash").alias("entity"),
        F.sum("count").alias("entity_docs"),
        count("*").alias("texts"),
    )
    entities = entities.where(
        (col("texts") >= min_support) & (col("entity_docs") < n_docs)
    )
    return (
        salted_join(text_entities, entities, "value")
        .select("text_hash", "entity", "entity_docs")
        .distinct()
    )


def _generalize_term(term: Column) -> Column:
    return concat(substring(term, 1, _GENERALIZED_PREFIX_LENGTH), lit("*"))


def _extract_terms(text: Column) -> Column:
    """Return the distinct terms of a text and their generalizations."""
    terms = array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))
    return let(
        terms,
        lambda bound_terms: concat(
            bound_terms, array_distinct(transform(bound_terms, _generalize_term))
        ),
    )


def _with_spans(
    docs: DataFrame, threshold: float, min_support: int
) -> tuple[DataFrame, str]:
    """Return the documents with a temporary column of their spans, and that column's name."""
    spans_col = unique_column_name(docs, "spans")
    lookup_col = unique_column_name(docs, "revealing")
    pii_texts = _get_texts_with_entities(docs)
    disclosures = _compute_disclosures(docs, pii_texts, threshold, min_support)
    terms_by_text = disclosures.groupBy("text_hash").agg(
        sort_array(collect_list("term")).alias("terms")
    )
    terms_by_text = terms_by_text.join(
        pii_texts.select("text_hash", explode("salts").alias("salt")), "text_hash"
    )
    terms_by_text = checkpoint(
        terms_by_text.select(struct("*").alias(lookup_col)), "revealing"
    )

    def mask_entity(entity: Column) -> Column:
        return entity.withField(
            "entity", concat(lit("["), upper(entity["kind"]), lit("]"))
        )

    # Produce the column with a generator (explode) so that Spark doesn't recompute it for the filters on it.
    annotated = docs.withColumn(
        spans_col,
        explode(
            array(
                transform(find_entities(clean_text_column()), mask_entity).cast(
                    _SPANS_SCHEMA
                )
            )
        ),
    )
    join_key = _salted_key(docs)
    lookup = col(lookup_col)
    join_condition = (join_key["text_hash"] == lookup["text_hash"]) & (
        join_key["salt"] == lookup["salt"]
    )
    pii_docs = annotated.where(size(spans_col) > 0).join(
        terms_by_text, join_condition, "left"
    )
    term_spans = _find_term_spans(clean_text_column(), col(spans_col), lookup["terms"])
    all_spans = when(lookup.isNull(), col(spans_col)).otherwise(
        concat(spans_col, term_spans)
    )
    pii_docs = pii_docs.withColumn(spans_col, _sort_spans(all_spans)).drop(lookup_col)
    return annotated.where(size(spans_col) == 0).union(pii_docs), spans_col


def _find_term_spans(
    text: Column, entity_spans: Column, disclosing_terms: Column
) -> Column:
    """Return the spans of ``disclosing_terms``, a sorted array, that don't overlap ``entity_spans``.

    Each word is looked up in both arrays by binary search.
    """

    def is_disclosing(term: Column) -> Column:
        return let(
            term,
            lambda bound_term: get(
                disclosing_terms, count_less_than(disclosing_terms, bound_term)
            ).eqNullSafe(bound_term),
        )

    def find_words_to_mask(starts: Column, max_ends: Column) -> Column:
        def needs_masking(word: Column) -> Column:
            masked_until = coalesce(
                get(max_ends, count_less_than(starts, word["end"]) - 1), lit(0)
            )
            return is_disclosing(lower(word["value"])) & (masked_until <= word["start"])

        return F.filter(
            let(text, lambda bound_text: find_match_spans(bound_text, _TERM_PATTERN)),
            needs_masking,
        )

    def to_span(word: Column) -> Column:
        value = word["value"]
        can_generalize = (length(value) > _GENERALIZED_PREFIX_LENGTH) & ~is_disclosing(
            _generalize_term(lower(value))
        )
        replacement = when(can_generalize, _generalize_term(value)).otherwise(
            "[REMOVED]"
        )
        return span(
            word["start"], word["end"], kind=lit(TERM_KIND), replacement=replacement
        )

    sorted_spans = sort_array(entity_spans)
    running_max_ends = prefix_scan(sorted_spans["end"], greatest)
    return transform(
        let(
            sorted_spans["start"],
            lambda starts: let(
                running_max_ends, lambda max_ends: find_words_to_mask(starts, max_ends)
            ),
        ),
        to_span,
    )


def _sort_spans(spans: Column) -> Column:
    def kind_rank(span_struct: Column) -> Column:
        return array_position(lit(list(SPAN_KINDS)), span_struct["kind"]).cast("int")

    return array_sort(
        spans,
        lambda a, b: when(
            a["start"] == b["start"], kind_rank(a) - kind_rank(b)
        ).otherwise(a["start"] - b["start"]),
    )
