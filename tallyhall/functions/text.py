"""Column expressions for tokenizing log lines and parsing numeric tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    to_json,
    try_validate_utf8,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# The token that marks the end of a log or topic.
END_MARKER = "EOF"

_PRINTABLE_ASCII = r"\A[ -~]*+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def tokens(text: Column) -> Column:
    """Split text on whitespace, returning an empty array for a blank line.

    Most lines are printable ASCII and take a fast path: splitting on spaces is cheaper than matching each token.
    """
    ascii_tokens = array_remove(split(text, " "), "")
    unicode_tokens = regexp_extract_all(text, lit(r"(?U)\S+"), 0)
    return when(text.rlike(_PRINTABLE_ASCII), ascii_tokens).otherwise(unicode_tokens)


def first_token(text: Column) -> Column:
    """Return the first token without splitting the rest, or an empty string for a blank line."""
    return regexp_extract(text, r"(?U)\S+", 0)


def split_fields(text: Column, max_fields: int) -> Column:
    """Split text on whitespace into at most `max_fields` fields, leaving any remainder in the last one."""
    return array_remove(split(strip(text), r"(?U)\s+", max_fields), "")


def clip_ends(text: Column) -> Column:
    """Remove the first and last code points unconditionally."""
    return text.substr(lit(2), greatest(length(text) - 2, lit(0)))


def starts_with_end_marker(line: Column) -> Column:
    """Return whether the line's first token is the end marker."""
    return line.contains(END_MARKER) & line.rlike(rf"(?U)\A\s*+{END_MARKER}(?!\S)")


def is_bare_end_marker(line: Column) -> Column:
    """Return whether the end marker is the line's only token."""
    return line.contains(END_MARKER) & (strip(line) == END_MARKER)


def integer(token: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null if malformed or out of range."""
    return when(token.rlike(_INTEGER), token.try_cast("long"))


def number(token: Column) -> Column:
    """Parse an ASCII decimal with optional sign, fraction and exponent, returning null if malformed or not finite.

    A plain cast would also accept `nan`, `inf` and `5d`.
    """
    value = token.try_cast("double")
    return when(token.rlike(_NUMBER) & is_finite(value), value)


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def decode_utf8(payload: Column) -> Column:
    """Decode the payload as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(payload.cast("string"))


def payload_fault(payload: Column) -> Column:
    """Return the decoding error (`null_payload` or `bad_utf8`), or null if the payload is valid."""
    return when(payload.isNull(), "null_payload").when(
        decode_utf8(payload).isNull(), "bad_utf8"
    )


def ascii_json(value: Column) -> Column:
    """Serialize an array, map or struct to JSON, escaping all non-ASCII characters."""
    return to_json(value, {"writeNonAsciiCharacterAsCodePoint": "true"})


def json_string(text: Column) -> Column:
    """Encode text as a quoted JSON string. It is wrapped in an array because `to_json` rejects plain strings."""
    return clip_ends(ascii_json(array(text)))
