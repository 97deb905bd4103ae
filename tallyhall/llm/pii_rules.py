"""Rules for matching PII in standard formats, and for validating and generating informal or obfuscated variants."""

import re
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER_PATTERNS = {
    # A match cannot start inside a run of digits. The lookbehind enforces this to keep the search linear.
    "ip": re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS = re.compile(r"[0-9]+")
_OBFUSCATION_PATTERN = re.compile(r" ?[\[(](at|dot|\.)[\])] ?| (at|dot) ")
_LOOSE_NUMBER = re.compile(r"[+(]?[0-9][ ()./0-9-]*[0-9]")


class Span(NamedTuple):
    """A PII match, with `start` and exclusive `end` offsets in code points."""

    kind: str
    start: int
    end: int


def standard_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches that pass validation, ordered by kind and start."""
    number_spans = [
        Span(kind, *match.span())
        for kind, pattern in _NUMBER_PATTERNS.items()
        for match in pattern.finditer(text)
        if _has_valid_digits(kind, match[0])
    ]
    return [*_find_emails(text), *number_spans]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching outward from each `@` sign.

    This finds the same matches as a full email regex without retrying at every character of a long word.
    """
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        local_part = _EMAIL_LOCAL_PART.match(text[cursor : domain.start()][::-1])
        if local_part:
            yield Span("email", domain.start() - local_part.end(), domain.end())
        cursor = domain.end() if local_part else domain.start()


def _has_valid_digits(kind: str, value: str) -> bool:
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    if kind == "ip":
        return len(groups) == 4 and all(
            int(group.lstrip("0")[:4] or 0) <= 255 for group in groups
        )
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_terms = (
        sum(divmod(int(digit) * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value, in any format, passes validation for its kind. Kinds without rules always pass."""
    normalized = _OBFUSCATION_PATTERN.sub(
        lambda match: "@" if "at" in match[0] else ".", value
    )
    if kind == "email":
        return list(_find_emails(normalized)) == [Span(kind, 0, len(normalized))]
    if kind == "ip":
        return bool(_NUMBER_PATTERNS[kind].fullmatch(normalized)) and _has_valid_digits(
            kind, normalized
        )
    if kind == "phone" and (
        normalized.isdigit() or _NUMBER_PATTERNS["ip"].search(normalized)
    ):
        return False
    return kind not in KINDS or (
        bool(_LOOSE_NUMBER.fullmatch(normalized))
        and _has_valid_digits(kind, normalized)
    )


def reformat_value(kind: str, value: str, rng: Random) -> str:
    """Rewrite a value in a randomly chosen informal or obfuscated format, such as those used to evade crawlers."""
    if kind == "email":
        at, dot = rng.choice(
            [
                (" at ", " dot "),
                (" [at] ", " [dot] "),
                ("(at)", "."),
                ("[at]", "."),
                (" at ", "."),
            ]
        )
        local_part, _, domain = value.partition("@")
        return local_part + at + domain.replace(".", dot)
    if kind == "ip":
        return value.replace(".", rng.choice(["[.]", "(.)"]))
    digits = "".join(_DIGITS.findall(value))
    if kind == "card":
        return rng.choice(" -./").join(
            digits[start : start + 4] for start in range(0, len(digits), 4)
        )
    template = rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"])
    return template.format(digits[-10:-7], digits[-7:-4], digits[-4:])
