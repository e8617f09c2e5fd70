"""Row keys for the wide tables: patient id, ``_`` and a reverse timestamp, so that newer rows sort first."""

from pulseward.functions.sql import literal, matches

_MAX_BIGINT = 9223372036854775807
_MAX_EPOCH_MILLIS = 253402300799999


def row_key(patient_id: str, ts: str) -> str:
    """Build a row key from a patient id and ``ts`` truncated to the second."""
    reversed_millis = f"{_MAX_BIGINT}BD - unix_seconds({ts}) * 1000"
    return f"concat({patient_id}, '_', lpad(string({reversed_millis}), 20, '0'))"


def parse_key_timestamp(key: str) -> str:
    """Extract the timestamp from a zero-padded or unpadded row key. Return null if the key is malformed."""
    suffix = f"substring_index({key}, '_', -1)"
    reversed_millis = f"try_cast({suffix} AS bigint)"
    is_valid = f"""contains({key}, '_') AND {matches(suffix, "[0-9]{19,20}")}
                      AND {reversed_millis} >= {_MAX_BIGINT - _MAX_EPOCH_MILLIS}"""
    return f"timestamp_millis({_MAX_BIGINT} - IF({is_valid}, {reversed_millis}, NULL))"


def parse_key_patient_id(key: str) -> str:
    """Extract the patient id from a well-formed row key. The id may itself contain ``_``."""
    return f"left({key}, length({key}) - length(substring_index({key}, '_', -1)) - 1)"


def key_range_predicate(
    key: str, patient_id: str, after_millis: int, until_millis: int
) -> str:
    """Build a pushdown predicate for a patient's rows in a time range, covering both padded and unpadded keys."""
    lower, upper = (
        _MAX_BIGINT - min(max(millis, 0), _MAX_EPOCH_MILLIS)
        for millis in (until_millis, after_millis + 1)
    )
    prefixes = (f"{patient_id}_0", f"{patient_id}_")
    ranges = (
        f"{key} >= {literal(f'{prefix}{lower}')} AND {key} <= {literal(f'{prefix}{upper}')}"
        for prefix in prefixes
    )
    return f"({' OR '.join(ranges)})"
