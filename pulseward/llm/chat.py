"""Normalize conversations in different layouts into one training format, using only DataFrame functions.

:func:`detect_layouts` hashes the nested field paths of each JSON record. This fingerprint selects a
declared :class:`RecordLayout`, which maps the record's fields to turns. :func:`format_turns` renders
the canonical turns with a :class:`ChatTemplate` and computes the loss spans. :func:`parse_turns` and
:func:`extract_loss_text` recover the turns and the loss text from the formatted output.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    posexplode,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_digest

from pulseward.llm.frames import clean_text_column, unique_column_name
from pulseward.llm.spans import extract_span_texts, let, prefix_scan, span

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_ESCAPE_CHAR = "\\"


@dataclass(frozen=True)
class Said:
    """A mapping to one turn with a fixed role, whose text is the non-empty ``fields`` joined by blank lines."""

    role: str
    fields: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if all fields are missing or null."""
        texts = array_compact(
            array(*(_get_string_field(record, path) for path in self.fields))
        )
        turn = _build_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return when(F.size(texts) > 0, array(turn)).otherwise(array())


@dataclass(frozen=True)
class Messages:
    """A mapping for messages with a role field: the array at ``path``, or the record itself if no path is set."""

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        """Return one turn per message. If the content is an array of parts, concatenate their ``text`` fields."""

        def to_turn(message: Column) -> Column:
            role = raw_role = _get_string_field(message, self.role)
            for alias, canonical in self.role_names.items():
                role = when(raw_role == alias, canonical).otherwise(role)
            parts = transform(
                try_variant_get(message, f"$.{self.text}", _ARRAY),
                lambda part: _get_string_field(part, "text"),
            )
            return _build_turn(
                role,
                coalesce(array_join(parts, ""), _get_string_field(message, self.text)),
            )

        messages = (
            try_variant_get(record, f"$.{self.path}", _ARRAY)
            if self.path
            else array(record)
        )
        return transform(messages, to_turn)


@dataclass(frozen=True)
class RecordLayout:
    """A record schema: its required and optional field paths, and the ordered mappings that produce its turns."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    mapping: tuple[Said | Messages, ...]

    def fingerprints(self) -> list[int]:
        """Return one fingerprint for each subset of the optional paths."""
        subsets = (
            subset
            for size in range(len(self.optional) + 1)
            for subset in combinations(self.optional, size)
        )
        signatures = (
            "\n".join(sorted({*self.required, *subset})) for subset in subsets
        )
        return [
            int.from_bytes(xxh64_digest(signature.encode(), 42), signed=True)
            for signature in signatures
        ]


_SYSTEM_TURN = Said("system", ("system",))
LAYOUTS = (
    RecordLayout("turn", ("role", "text"), (), (Messages(None, "role", "text"),)),
    RecordLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        ("system",),
        (_SYSTEM_TURN, Messages("messages", "role", "content")),
    ),
    RecordLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        ("system",),
        (
            _SYSTEM_TURN,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    RecordLayout(
        "prompt",
        ("prompt", "completion"),
        ("system",),
        (_SYSTEM_TURN, Said("user", ("prompt",)), Said("assistant", ("completion",))),
    ),
    RecordLayout(
        "instruction",
        ("instruction", "output"),
        ("input", "system"),
        (
            _SYSTEM_TURN,
            Said("user", ("instruction", "input")),
            Said("assistant", ("output",)),
        ),
    ),
    RecordLayout(
        "question",
        ("question.text", "answer.text"),
        ("context",),
        (
            Said("user", ("context", "question.text")),
            Said("assistant", ("answer.text",)),
        ),
    ),
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    In roles and texts, a backslash is escaped as ``\\0`` and each of the ``controls`` as a backslash
    followed by its 1-based index. In roles, the separator is escaped the same way. This prevents
    content from being mistaken for a turn boundary.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")

    def __post_init__(self):
        markers = (*self.controls, self.separator)
        if len(markers) > 9 or any(
            not marker or _ESCAPE_CHAR in marker or marker[0].isdigit()
            for marker in markers
        ):
            raise ValueError(
                "use at most eight controls, none empty, with a backslash or starting with a digit"
            )
        if not any(control in self.closing for control in self.controls):
            raise ValueError("the closing must hold one of the controls")
        if any(
            marker.endswith(marker[:n])
            for marker in (self.separator, self.closing)
            for n in range(1, len(marker))
        ):
            raise ValueError("the separator and the closing must not end as they begin")

    def escape(self, text: Column, *extra_markers: str) -> Column:
        """Escape backslashes, control strings and any ``extra_markers`` in ``text``."""
        for index, marker in enumerate((_ESCAPE_CHAR, *self.controls, *extra_markers)):
            text = replace(text, lit(marker), lit(f"{_ESCAPE_CHAR}{index}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        for index, marker in reversed(
            list(enumerate((_ESCAPE_CHAR, *self.controls, self.separator)))
        ):
            text = replace(text, lit(f"{_ESCAPE_CHAR}{index}"), lit(marker))
        return text


HEADINGS_TEMPLATE = ChatTemplate()
CHATML_TEMPLATE = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)


def detect_layouts(
    records: DataFrame, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``record`` and add its ``fingerprint``, matching ``layout`` and extracted ``turns``.

    The fingerprint hashes only the field paths declared by at least one layout, so extra fields and field
    order are ignored. ``layout`` and ``turns`` are null for records that are null, are invalid JSON, have
    duplicate keys, or don't match exactly one layout. Null roles and texts become empty strings.
    Spark can't parse JSON strings over 20 million characters, so longer texts must be arrays of parts.
    """
    layout_lookup = {
        fingerprint: layout.name
        for layout in layouts
        for fingerprint in layout.fingerprints()
    }
    if len(layout_lookup) < sum(len(layout.fingerprints()) for layout in layouts):
        raise ValueError("two layouts have the same fields")
    known_paths = sorted(
        {path for layout in layouts for path in layout.required + layout.optional}
    )
    depth = 1 + max(path.count(".") for path in known_paths)
    parsed_col = unique_column_name(records, "parsed")
    paths = sort_array(
        array_intersect(lit(known_paths), extract_field_paths(col(parsed_col), depth))
    )

    layout_names = map_from_arrays(
        lit(list(layout_lookup)), lit(list(layout_lookup.values()))
    )
    turns = lit(None).cast(_TURNS_SCHEMA)
    for layout in layouts:
        layout_turns = concat(
            *(source.turns(col(parsed_col)) for source in layout.mapping)
        )
        turns = when(col("layout") == layout.name, layout_turns).otherwise(turns)
    return (
        records.withColumn(parsed_col, explode(array(try_parse_json("record"))))
        .withColumn("fingerprint", xxhash64(array_join(paths, "\n")))
        .withColumn("layout", try_element_at(layout_names, "fingerprint"))
        .withColumn("turns", turns)
        .drop(parsed_col)
    )


def extract_field_paths(value: Column, depth: int) -> Column:
    """Return the distinct field paths of a variant, such as ``a.b`` or ``a[].b``, up to ``depth`` levels deep."""

    def child_paths(prefix: Column, child: Column) -> Column:
        return transform(
            extract_field_paths(child, depth - 1), lambda path: concat(prefix, path)
        )

    def entry_paths(entry: Column) -> Column:
        name = entry["key"]
        elements = coalesce(entry["value"].try_cast(_ARRAY), array())
        array_paths = flatten(
            transform(elements, lambda x: child_paths(concat(name, lit("[].")), x))
        )
        return concat(
            array(name),
            child_paths(concat(name, lit(".")), entry["value"]),
            array_distinct(array_paths),
        )

    fields = value.try_cast(_OBJECT)
    paths = (
        map_keys(fields)
        if depth == 1
        else flatten(transform(map_entries(fields), entry_paths))
    )
    return coalesce(paths, array())


def normalize_turns(records: DataFrame, *keys: str) -> DataFrame:
    """Explode the output of :func:`detect_layouts` into one row per turn.

    The result has the ``keys``, the turn's ``position`` in its record, ``role`` and ``text``. Null or blank
    records produce no rows. Any other record without a layout fails the job to prevent silent data loss.
    If unmatched records are expected, quarantine them first with ``where("layout IS NULL")``.
    """
    error_message = concat(
        lit("no layout fits the record "), to_json(struct(*keys, "fingerprint"))
    )
    is_unmatched = col("layout").isNull() & col("record").rlike(r"\S")
    turns = when(is_unmatched, raise_error(error_message)).otherwise(col("turns"))
    exploded_df = records.select(*keys, posexplode(turns).alias("position", "said"))
    return exploded_df.select(*keys, "position", "said.role", "said.text")


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = HEADINGS_TEMPLATE,
    *,
    keys: Sequence[str] = ("conv_id",),
    order: Sequence[str] = ("turn",),
    loss_role: str = "assistant",
) -> DataFrame:
    """Group turns by ``keys`` and render each conversation as ``formatted`` text with its ``loss_spans``.

    The loss spans cover the text of the ``loss_role`` turns. Each input row is a turn; rows are not
    deduplicated. Turns are sorted by ``order`` with nulls last, then by role and text. Null keys are
    grouped like any other value, null roles and texts become empty strings, and other columns are dropped.
    Turns are escaped before the shuffle, but each conversation is collected into a single value. To cap
    the size of very long conversations, add a grouping key such as ``turn div 1000``.
    """
    role = clean_text_column("role")
    text = clean_text_column()
    header = concat(
        lit(template.opening),
        template.escape(role, template.separator),
        lit(template.separator),
    )
    sort_keys = [
        sort_key for name in order for sort_key in (col(name).isNull(), col(name))
    ]
    turn_struct = struct(
        *(sort_key.alias(f"rank_{index}") for index, sort_key in enumerate(sort_keys)),
        role.alias("role"),
        template.escape(text).alias("text"),
        header.alias("head"),
    )
    turns_col = unique_column_name(turns, "turns")
    conversations = turns.groupBy(*keys).agg(
        sort_array(collect_list(turn_struct)).alias(turns_col)
    )

    def loss_span(turn: Column, end: Column) -> Column:
        text_end = end - len(template.closing)
        return when(
            turn["role"] == loss_role, span(text_end - length(turn["text"]), text_end)
        )

    rendered = transform(
        turns_col,
        lambda turn: concat(turn["head"], turn["text"], lit(template.closing)),
    )
    sizes = transform(
        turns_col,
        lambda turn: length(turn["head"])
        + length(turn["text"])
        + len(template.closing),
    )
    loss_spans = array_compact(
        zip_with(turns_col, prefix_scan(sizes, lambda a, b: a + b), loss_span)
    )
    return conversations.select(
        *keys,
        array_join(rendered, "").alias("formatted"),
        loss_spans.alias("loss_spans"),
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = HEADINGS_TEMPLATE
) -> Column:
    """Parse a formatted conversation into an array of turns, each with ``role`` and ``text``."""

    def parse_turn(segment: Column) -> Column:
        role_and_text = split(
            substr(segment, lit(len(template.opening) + 1)),
            re.escape(template.separator),
            2,
        )
        return let(
            role_and_text,
            lambda pair: _build_turn(
                template.unescape(get(pair, 0)), template.unescape(get(pair, 1))
            ),
        )

    return transform(
        array_remove(split(formatted, re.escape(template.closing)), ""), parse_turn
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = HEADINGS_TEMPLATE
) -> Column:
    """Return the concatenated, unescaped text covered by ``loss_spans``."""
    return template.unescape(array_join(extract_span_texts(formatted, loss_spans), ""))


def _get_string_field(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
