"""Column expressions for text spans: structs with a ``start`` and an exclusive ``end``, as 0-based code point offsets.

They use only built-in functions and run in roughly linear time, regardless of the number of spans in a text.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    call_function,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it inside a loop."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative ``combine``, doubling the stride each step."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def count_less_than(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array below ``value`` by binary search. Both arguments are evaluated at every step."""

    def search_step(count: Column, level: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), level)
        return when(get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    max_level = log2(size(sorted_values) + 1.5).cast("int")
    return aggregate(sequence(max_level, lit(0)), lit(0), search_step)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with a ``value``. The pattern must never produce an empty match."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: span(end - length(value), end, value=value),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    return struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in fields.items())
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the text of each span. A fixed-width encoding avoids rescanning the text from the start for each one."""

    def extract_text(utf32_text: Column, text_span: Column) -> Column:
        span_bytes = substring(
            utf32_text,
            4 * text_span["start"] + 1,
            4 * greatest(text_span["end"] - text_span["start"], lit(0)),
        )
        return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32_text: transform(
            spans, lambda text_span: extract_text(utf32_text, text_span)
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must be sorted by start; any covered by earlier ones are skipped."""

    def apply_replacements(max_ends: Column) -> Column:
        gaps = zip_with(
            max_ends,
            array_append(spans["start"], length(text)),
            lambda start, end: span(start, end),
        )
        replacements = transform(
            spans,
            lambda text_span, i: when(
                text_span["end"] > max_ends[i], text_span["replacement"]
            ),
        )
        return array_join(
            zip_with(
                extract_span_texts(text, gaps),
                replacements,
                lambda gap, replacement: concat_ws("", gap, replacement),
            ),
            "",
        )

    max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    return when(size(spans) > 0, let(max_ends, apply_replacements)).otherwise(text)
