"""SQL expressions for strict JSON parsing and lossless serialization."""

from pulseward.functions.sql import let, literal

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_error')"


def parse_json_object(text: str, fields: str) -> str:
    """Parse ``text`` into a struct of ``fields``. Return null unless it is exactly one JSON object matching the schema.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as
    the first element of an array whose second element must be a sentinel containing the text's hash.
    The hash field is typed as a string, which accepts any value, in case the input has a property of the same name.
    """
    wrapped = f"""concat('{{"_list":[', {text}, ',{{"_hash":', string(xxhash64({text})), '}}]}}')"""
    schema = literal(f"_list array<struct<{fields}, _hash string>>, _error string")
    is_valid = f"parsed._error IS NULL AND get(parsed._list, 1)._hash = string(xxhash64({text}))"
    return let(
        "parsed",
        f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})",
        f"IF({is_valid}, get(parsed._list, 0), NULL)",
    )


def without_secrets(text: str) -> str:
    """Redact the value of every ``secret`` property in ``text``, even if the JSON is truncated or malformed."""
    pattern = r"""((["'])secret\2\s*:\s*)(?:"(?:[^"\\]|\\.)*+"?|'[^']*+'?|[^\s,}]*+)"""
    return f"""regexp_replace({text}, {literal(pattern)}, '$1$2$2')"""


def is_number(value: str) -> str:
    """Check whether the variant ``value`` is a JSON number."""
    return f"(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)')"


def get_variant_string(value: str) -> str:
    """Return the variant ``value`` as a string, or null if it is not a JSON string."""
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def to_json_line(record: str) -> str:
    """Serialize the struct ``record`` to single-line JSON, preserving null fields."""
    return f"to_json({record}, map('ignoreNullFields', 'false'))"
