"""DuckDB SQL equivalents of the text functions, used to build the reference queries for tests."""

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def tokens(text: str) -> str:
    """Return SQL that splits text on whitespace into a list of tokens."""
    return f"regexp_extract_all({text}, '[^{WHITE_SPACE}]+')"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def strip_outer_chars(text: str) -> str:
    """Return SQL that removes the first and last code points."""
    return f"substr({text}, 2, greatest(length({text}) - 2, 0))"


def parse_integer_sql(token: str) -> str:
    """Return SQL that parses a token as a 64-bit integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({token}, '[+-]?[0-9]+') THEN try_cast({token} AS BIGINT) END"


def parse_number_sql(token: str) -> str:
    """Return SQL that parses a decimal token as a finite double, or yields null if it is invalid."""
    value = f"try_cast({token} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({token}, '{pattern}') AND isfinite({value}) THEN {value} END"
