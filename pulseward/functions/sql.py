"""General-purpose helpers for building SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

Constant = str | int | float | datetime

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch, Spark's internal timestamp representation."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def literal(value: Constant) -> str:
    """Render a Python constant as a SQL literal. Floats become doubles; datetimes must be timezone-aware."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"timestamp_micros({to_epoch_micros(value)}L)"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_in(value: str, allowed: Iterable[Constant]) -> str:
    """Check whether ``value`` is one of the ``allowed`` constants."""
    return f"{value} IN ({', '.join(map(literal, allowed))})"


def any_of(conditions: Sequence[str]) -> str:
    """Combine conditions with OR as a balanced tree, since a long chain would overflow the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"


def lookup(
    key: str, mapping: Mapping[Constant, Constant], default: str = "NULL"
) -> str:
    """Build a CASE expression that looks up ``key`` in a small mapping of constants."""
    cases = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items())
    return f"CASE {key} {cases} ELSE {default} END"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a regular expression."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def conditional_array(items: Iterable[tuple[str, str]]) -> str:
    """Build an array from (condition, value) pairs, keeping the values whose condition is true."""
    return (
        "array_compact(array("
        + ", ".join(f"IF({condition}, {value}, NULL)" for condition, value in items)
        + "))"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated only once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def last_non_null(value: str, order_by: str) -> str:
    """Build an aggregate that returns the non-null ``value`` with the greatest ``order_by``."""
    return f"max_by({value}, {order_by}) FILTER (WHERE {value} IS NOT NULL)"


def deterministic_id(prefix: str, *key_columns: str) -> str:
    """Build an id from ``prefix``, an underscore and 24 hex digits of a hash of the prefix and ``key_columns``."""
    parts = ", ".join(f"string({column})" for column in key_columns)
    return (
        f"concat('{prefix}_', left(sha2(concat_ws('|', '{prefix}', {parts}), 256), 24))"
    )
