"""SQL expressions for validating, rounding, parsing and formatting numeric measurements."""

from pulseward.functions.sql import let, matches


def is_finite(value: str) -> str:
    """Check that ``value`` is neither NaN nor infinite. Spark orders NaN above infinity, so two comparisons suffice."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return ``value`` if it is finite, otherwise null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def round_to_tenth(value: str) -> str:
    """Round to one decimal place with ties toward positive infinity: -2.25 gives -2.2, whereas ``round`` gives -2.3.

    ``floor`` returns a bigint, so it is skipped for values that would overflow, which are already integral.
    """
    scaled = f"({value} * 10D + 0.5D)"
    return f"(IF(abs({scaled}) < 1e18D, double(floor({scaled})), {scaled}) / 10D)"


def parse_decimal(text: str) -> str:
    """Parse a plain decimal such as ``-3`` or ``72.5`` into a double. Return null for any other format."""
    is_plain_decimal = matches(text, r"-?\d+(\.\d+)?")
    return f"IF({is_plain_decimal}, try_cast({text} AS double), NULL)"


def format_decimal(value: str) -> str:
    """Format ``value`` as the shortest round-trippable decimal with a fractional part, such as ``72.0``.

    Scientific notation is used only if the value doesn't fit in 20 integer and 18 fractional digits.
    """
    padded = f"string(try_cast(string({value}) AS decimal(38, 18)))"
    trimmed = r"regexp_replace(padded, r'(\.\d+?)0*\z', '$1')"
    expanded = let(
        "padded",
        padded,
        f"IF(try_cast(padded AS double) = {value}, {trimmed}, string({value}))",
    )
    return f"IF(abs({value}) >= 1e7D OR abs({value}) < 1e-3D AND {value} <> 0, {expanded}, string({value}))"
