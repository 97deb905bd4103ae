"""Generate small tables dense with edge cases: nulls, duplicates, ties, irregular whitespace and one hot key each.

All names, comments and malformed bytes are synthetic.
"""

import random
from datetime import date, timedelta

from tallyhall.sources.schemas import GAMES_YEARS, athlete_table
from tests.support import minutes_after_start

TOKEN_SEPARATORS = [" "] * 40 + [
    "  ",
    "\t",
    "\v",
    "\N{NEXT LINE}",
    "\N{NO-BREAK SPACE}",
    "\N{LINE SEPARATOR}",
    "\N{IDEOGRAPHIC SPACE}",
]
LINE_PADDING = [""] * 6 + [" ", "\r", " \r", "\n", "\N{EM SPACE}"]

# The fullwidth letter sorts before the emoji by code point, but after it by UTF-16 code unit.
EDGE_CASE_IDS = [
    "\N{FULLWIDTH LATIN SMALL LETTER U}",
    "🙂",
    'q"\\',
    "a\N{ZERO WIDTH SPACE}b",
    "a\x1fb",
]
EDGE_CASE_NUMBERS = "0 -0 -40 +250 0080 12.5 .5 7. 1e3 1e999 nan inf 5d 1_000 ٣ 9999999999999999999999".split()


def generate_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all eight tables."""
    rng = random.Random(7)
    return {
        **{
            athlete_table(year): _with_duplicates(
                rng, [_random_entry(rng) for _ in range(150)]
            )
            for year in GAMES_YEARS
        },
        "coaches": _with_duplicates(rng, [_random_coach(rng) for _ in range(30)]),
        "medals": _with_duplicates(rng, [_random_medal(rng) for _ in range(250)]),
        "judge_log": _generate_log_rows(
            rng, [_random_judge_line(rng) for _ in range(900)]
        ),
        "judge_messages": _generate_message_rows(rng),
        "social_log": _generate_log_rows(
            rng, [_random_social_line(rng) for _ in range(600)]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _skewed_id(rng: random.Random, prefix: str, cardinality: int) -> str:
    return f"{prefix}{1 if rng.random() < 1 / 3 else rng.randint(2, cardinality)}"


def _add_noise(rng: random.Random, text: str) -> str | None:
    return rng.choices(
        [text, text.upper(), text.title(), f"{text} ", f"\t{text}", None],
        [60, 15, 15, 2, 1, 5],
    )[0]


def _random_sport(rng: random.Random) -> str | None:
    return _add_noise(rng, rng.choice(["judo", "judo", "pétanque", "luge"]))


def _random_country(rng: random.Random) -> str | None:
    return _add_noise(rng, rng.choice(["China", "India", "USA", "USA", "Nolmere"]))


def _random_name(rng: random.Random) -> str | None:
    return _add_noise(
        rng,
        rng.choice(
            [
                "Zoe",
                "Zoe",
                "Émile",
                'Doe, "Jo"',
                "two\r\nlines",
                "a\rb\nc",
                "#1 \\",
                *EDGE_CASE_IDS,
            ]
        ),
    )


def _random_entry(rng: random.Random) -> tuple:
    return (
        _add_noise(rng, _skewed_id(rng, "a", 20)),
        _random_name(rng),
        rng.choice([date(1990, 1, 31), date(1, 1, 1), None]),
        rng.choice([1.7, 1.85, 190.0, 0.0, -1.0, float("nan"), float("inf"), None]),
        rng.choice([60, 85, 0, None]),
        _random_sport(rng),
        _random_country(rng),
        rng.choice([0, 5, 5, 80, 900, 2_000_000_000, 2_100_000_000, -1, None]),
        rng.choice([0, 7, None]),
        rng.choice([10.5, 99.25, 1e300, float("nan"), None]),
        _add_noise(rng, rng.choice(["open", "solo"])),
        _add_noise(rng, _skewed_id(rng, "c", 16)),
    )


def _random_coach(rng: random.Random) -> tuple:
    return (
        _add_noise(rng, f"c{rng.randint(1, 12)}"),
        _random_name(rng),
        _random_sport(rng),
        50,
        None,
        _random_country(rng),
        "k1",
        "Board",
    )


def _random_medal(rng: random.Random) -> tuple:
    return (
        _add_noise(rng, _skewed_id(rng, "a", 22)),
        _random_sport(rng),
        _add_noise(rng, rng.choice(["open", "solo"])),
        rng.choice([*GAMES_YEARS * 5, 2008, None]),
        _add_noise(rng, "Host"),
        _add_noise(rng, rng.choice(["gold", "silver", "bronze", "diploma"])),
    )


def _join_with_random_whitespace(rng: random.Random, tokens: list[str]) -> str:
    if rng.random() < 0.12:
        tokens = rng.choice(
            [tokens[:-1], tokens[: rng.randrange(len(tokens))], [*tokens, "extra"]]
        )
    prefix = rng.choice(LINE_PADDING) + "".join(
        token + rng.choice(TOKEN_SEPARATORS) for token in tokens[:-1]
    )
    return prefix + "".join(tokens[-1:]) + rng.choice(LINE_PADDING)


def _random_number(rng: random.Random, *typical_values: str) -> str:
    return rng.choice(EDGE_CASE_NUMBERS if rng.random() < 0.15 else typical_values)


def _random_judge_line(rng: random.Random) -> str:
    user = rng.choice(EDGE_CASE_IDS) if rng.random() < 0.1 else _skewed_id(rng, "u", 14)
    submission = [
        user,
        _skewed_id(rng, "p", 7),
        rng.choice(["DP", "Graphs", "Énigmes"]),
        rng.choice(["Easy", "Medium", "Hard", "hard"]),
        _skewed_id(rng, "s", 300),
        rng.choice(["Passed", "Passed", "Passed", "Failed", "TLE", "passed"]),
        rng.choice(["C++", "Python", "python"]),
        _random_number(rng, "100", "240", "3000"),
    ]
    contest = [
        "competition",
        _skewed_id(rng, "c", 12),
        *submission,
        _random_number(rng, "1", "62", "-8"),
    ]
    invalid_records = [
        ["eof"],
        ["EOFError", "x"],
        ["Problem", *submission],
        ["problems", "EOF"],
    ]
    candidate_records = [
        ["problem", *submission],
        contest,
        ["solution", user, "p1", "s1", _random_number(rng, "3", "-3")],
        rng.choice(invalid_records),
    ]
    return _join_with_random_whitespace(
        rng, rng.choices(candidate_records, [10, 6, 2, 1])[0]
    )


def _random_social_line(rng: random.Random) -> str:
    def random_handle() -> str:
        return (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.1
            else _skewed_id(rng, f"@{community}", 9)
        )

    community = rng.choice("aab")
    event_type = rng.choice(
        ["like"] * 6 + ["comment"] * 3 + ["share"] * 4 + ["follow", "Like", "stop"]
    )
    extra_fields = {
        "comment": [
            rng.choice(
                [
                    '"so  nice "',
                    '""',
                    "x",
                    "bare words",
                    '"a \\ "b" 🙂"',
                    "🙂é🙂",
                    '"one\ntwo"',
                ]
            )
        ],
        "share": [random_handle() for _ in range(rng.randint(0, 3))],
    }
    return _join_with_random_whitespace(
        rng,
        [
            event_type,
            random_handle(),
            random_handle(),
            rng.choice(["1", "1", "1", "01"]),
            *extra_fields.get(event_type, []),
        ],
    )


def _generate_log_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Build log rows timestamped on a 15-minute grid or 1 microsecond later, to hit and narrowly miss time boundaries."""
    lines = _with_duplicates(rng, lines)
    for marker, lines_after in ((" EOF of day", 90), ("EOF\r", 60), ("EOF", 30)):
        lines.insert(-lines_after - rng.randrange(10), marker)
    rows = []
    for index, line in enumerate(lines):
        day = rng.choice([0, 0, 0, 0, 1, 2, 7, 14, 42, 43])
        logged_at = minutes_after_start(
            day * 24 * 60 + 15 * rng.randint(-12, 12)
        ) + timedelta(microseconds=rng.choice([0, 0, 1]))
        rows.append(
            (index * 10**10 - 5, None if rng.random() < 0.05 else logged_at, line)
        )
    rng.shuffle(rows)
    return rows


def _generate_message_rows(rng: random.Random) -> list[tuple]:
    invalid_payloads = [
        None,
        b"EOF \xff",
        b"solution u1 p s 1\xed\xa0\x80",
        b"\xc0\x80",
    ]
    rows = [
        (
            seq,
            topic,
            sent_at,
            (
                rng.choice(invalid_payloads)
                if "EOF" not in line and rng.random() < 0.05
                else line.encode()
            ),
        )
        for topic in ("problem", "competition", "solution", "audit")
        for seq, sent_at, line in _generate_log_rows(
            rng, [_random_judge_line(rng) for _ in range(250)]
        )
    ]
    rows = _with_duplicates(rng, rows)
    rng.shuffle(rows)
    return rows
