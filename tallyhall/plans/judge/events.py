"""Log line parsing and the validation rules for each analysis.

The first token of a line is its event kind. Parsing is case-sensitive, and lines are not deduplicated.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, when

from tallyhall.functions.scoring import contest_points, lookup, rating_change
from tallyhall.functions.text import integer, number, tokens
from tallyhall.operators.columns import compute_once

# Event kinds: practice submission, contest submission and published solution.
PROBLEM, COMPETITION, SOLUTION = KINDS = ("problem", "competition", "solution")

# Fields that follow the kind token, in order. The two middle fields of a solution are unused.
_SUBMISSION_FIELDS = (
    "user_id",
    "problem_id",
    "category",
    "difficulty",
    "submission_id",
    "status",
    "language",
    "runtime_text",
)
FIELDS_BY_KIND = {
    PROBLEM: _SUBMISSION_FIELDS,
    COMPETITION: ("comp_id", *_SUBMISSION_FIELDS, "time_taken_text"),
    SOLUTION: ("user_id", None, None, "upvotes_text"),
}

# Maps each numeric column to its source field and parser.
_NUMERIC_FIELDS = {
    "runtime": ("runtime_text", number),
    "whole_runtime": ("runtime_text", integer),
    "time_taken": ("time_taken_text", integer),
    "upvotes": ("upvotes_text", integer),
}


@dataclass(frozen=True)
class ValidationRule:
    """Defines which lines are valid for an analysis.

    `min_tokens` maps each applicable event kind to its minimum token count. `numbers` maps each
    required numeric column to the rejection reason used when it cannot be parsed.
    """

    name: str
    min_tokens: Mapping[str, int]
    max_tokens: int | None = None
    numbers: Mapping[str, str] = field(default_factory=dict)
    divides_by_runtime: bool = False

    def applies(self) -> Column:
        """Check whether this rule applies to a parsed line's event kind."""
        return col("kind").isin(*self.min_tokens)

    def fault(self) -> Column:
        """Return a parsed line's first rejection reason, or null if it is valid or the rule does not apply."""
        token_count = col("token_count")
        reason = when(
            token_count < lookup(col("kind"), self.min_tokens), "too_few_tokens"
        )
        if self.max_tokens:
            reason = reason.when(token_count > self.max_tokens, "too_many_tokens")
        for column, parse_error in self.numbers.items():
            reason = reason.when(col(column).isNull(), parse_error)
        if self.divides_by_runtime:
            reason = reason.when(col("runtime") == 0, "zero_runtime")
        return when(self.applies(), reason)

    def accepts(self) -> Column:
        """Check whether a parsed line has an applicable event kind and passes validation."""
        return self.applies() & self.fault().isNull()


STATISTICS_RULE = ValidationRule("statistics", {PROBLEM: 9}, max_tokens=9)
LEADERBOARD_RULE = ValidationRule(
    "leaderboard",
    {COMPETITION: 11},
    numbers={"whole_runtime": "bad_runtime", "time_taken": "bad_time_taken"},
)
RATING_RULE = ValidationRule(
    "rating",
    {PROBLEM: 9, COMPETITION: 10},
    numbers={"runtime": "bad_runtime"},
    divides_by_runtime=True,
)
UPVOTES_RULE = ValidationRule(
    "upvotes", {SOLUTION: 5}, numbers={"upvotes": "bad_upvotes"}
)
SUBMISSIONS_RULE = ValidationRule("submissions", {PROBLEM: 9, COMPETITION: 10})


def parse_lines(
    lines: DataFrame,
    rules: Sequence[ValidationRule],
    numeric_fields: Iterable[str] = (),
) -> DataFrame:
    """Add `kind`, `token_count`, the rules' event fields and numeric columns, and any extra `numeric_fields`.

    No rows are dropped. Missing fields are null.
    """
    kinds = _get_event_kinds(rules)
    line_tokens = col("_tokens")
    kind_column = get(line_tokens, 0)
    field_tokens: dict[str, dict[str, Column]] = {}
    for kind in kinds:
        for position, name in enumerate(FIELDS_BY_KIND[kind], start=1):
            if name:
                field_tokens.setdefault(name, {})[kind] = get(line_tokens, position)
    fields = {
        name: lookup(kind_column, token_by_kind)
        for name, token_by_kind in field_tokens.items()
    }
    tokenized = compute_once(lines, _tokens=tokens(col("line")))
    tokenized = tokenized.withColumns(
        {"kind": kind_column, "token_count": size(line_tokens), **fields}
    ).drop("_tokens")

    fields_to_parse = {
        *numeric_fields,
        *(name for rule in rules for name in rule.numbers),
    }
    return compute_once(
        tokenized,
        **{
            name: parse(col(source))
            for name, (source, parse) in _NUMERIC_FIELDS.items()
            if name in fields_to_parse
        }
    )


def parse_events(
    lines: DataFrame,
    rules: Sequence[ValidationRule],
    numeric_fields: Iterable[str] = (),
) -> DataFrame:
    """Parse lines of the rules' event kinds, valid or not. Most other lines are filtered out before tokenizing."""
    kinds = _get_event_kinds(rules)
    may_match = reduce(operator.or_, [col("line").contains(kind) for kind in kinds])
    return parse_lines(lines.filter(may_match), rules, numeric_fields).filter(
        col("kind").isin(*kinds)
    )


def parse_valid_events(
    lines: DataFrame, rule: ValidationRule, numeric_fields: Iterable[str] = ()
) -> DataFrame:
    """Parse lines and return the events that are valid under `rule`."""
    return parse_events(lines, [rule], numeric_fields).filter(rule.accepts())


def parse_passed_submissions(
    lines: DataFrame, rule: ValidationRule, numeric_fields: Iterable[str] = ()
) -> DataFrame:
    """Parse lines and return the valid submissions with status `Passed`."""
    return parse_valid_events(
        lines.filter(col("line").contains("Passed")), rule, numeric_fields
    ).filter(is_pass())


def is_pass() -> Column:
    """Check whether a parsed submission has status `Passed`."""
    return col("status") == "Passed"


def points_column() -> Column:
    """Return the contest points for a line accepted by `LEADERBOARD_RULE`."""
    return contest_points(
        col("status"), col("difficulty"), col("whole_runtime"), col("time_taken")
    )


def rating_delta_column() -> Column:
    """Return the rating change for a line accepted by `RATING_RULE`."""
    return rating_change(col("status"), col("difficulty"), col("runtime"))


def _get_event_kinds(rules: Sequence[ValidationRule]) -> list[str]:
    return [kind for kind in KINDS if any(kind in rule.min_tokens for rule in rules)]
