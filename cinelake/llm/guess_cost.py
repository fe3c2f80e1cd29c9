"""Estimate how many guesses an attacker needs to crack a password.

Based on Wheeler, "zxcvbn: low-budget password strength estimation" (2016). A value is segmented
into dictionary words, dates, repeats, keyboard walks and brute-force spans. Guess counts multiply
across segments, so their logarithms add, and dynamic programming finds the minimum-cost
segmentation. All costs are log10 guess counts, and runtime is linear in the value's length.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from math import comb, log10
from typing import NamedTuple

# Common passwords and placeholder words used in examples, most likely first.
COMMON_PASSWORDS = """
    password admin secret test example changeme your my here token key api pass user root default
    welcome letmein login master guest dummy sample placeholder redacted none null true false foo
    bar iloveyou monkey dragon football baseball sunshine princess shadow superman hunter trustno
    hello love summer winter spring autumn change insert enter replace access required string value
""".split()

# US keyboard rows as (unshifted, shifted). Each row is offset half a key right of the one above.
KEYBOARD = [
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
]
KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
SHIFTED_KEYS = frozenset("".join(shifted for _, shifted in KEYBOARD))

# Maps leetspeak digits and symbols back to letters.
LEET_SUBSTITUTIONS = str.maketrans("@4310!$57", "aaeioisst")

YEAR = r"(?:19|20)\d\d"
MONTH = r"(?:0[1-9]|1[0-2])"
DAY = r"(?:0[1-9]|[12]\d|3[01])"
DAY_AND_MONTH = rf"(?:{DAY}[-/._]?{MONTH}|{MONTH}[-/._]?{DAY})"

# Date formats, each paired with its number of possible dates.
DATE_PATTERNS = [
    (re.compile(pattern, re.ASCII), count)
    for pattern, count in [
        (YEAR, 200),
        (DAY_AND_MONTH, 2 * 366),
        (rf"{DAY_AND_MONTH}[-/._]?\d\d", 2 * 366 * 100),
        (rf"{DAY_AND_MONTH}[-/._]?{YEAR}", 2 * 366 * 200),
        (rf"{YEAR}[-/._]?{MONTH}[-/._]?{DAY}", 366 * 200),
    ]
]

MAX_WORD_LENGTH = 20
MAX_WALK_LENGTH = 16
MAX_REPEAT_PERIOD = 16

# Ten guesses per brute-force character, and four to choose the pattern type.
CHARACTER_COST = 1.0
PATTERN_COST = log10(4)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def rank_words(words: Sequence[str] = ()) -> dict[str, int]:
    """Build a ranked dictionary of the common passwords followed by `words`, starting at rank 1."""
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), 1)
    }


def guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    """Return log10 of the estimated number of guesses for `value`."""
    return _prefix_costs(patterns_by_end(value, ranks))[-1]


def find_min_cost_segments(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the minimum-cost segmentation of `value`, ordered left to right."""
    patterns = list(patterns_by_end(value, ranks))
    costs = _prefix_costs(patterns)
    segments: list[Segment] = []
    end = len(value)
    while end:
        candidates = [
            Segment("brute_force", end - 1, end, CHARACTER_COST),
            *patterns[end - 1],
        ]
        segment = min(
            candidates, key=lambda candidate: costs[candidate.start] + candidate.cost
        )
        if segments and segment.pattern == segments[-1].pattern == "brute_force":
            next_segment = segments.pop()
            segment = segment._replace(
                end=next_segment.end, cost=segment.cost + next_segment.cost
            )
        segments.append(segment)
        end = segment.start
    return segments[::-1]


def patterns_by_end(value: str, ranks: Mapping[str, int]) -> Iterator[list[Segment]]:
    """Yield the word, date, repeat and keyboard walk matches ending at each character."""
    matchers = {
        "word": _match_words(value, ranks),
        "date": _match_dates(value),
        "repeat": _match_repeats(value),
        "walk": _match_walks(value),
    }
    for end, matches_by_pattern in enumerate(zip(*matchers.values()), start=1):
        yield [
            Segment(pattern, start, end, PATTERN_COST + log10(guesses))
            for pattern, matches in zip(matchers, matches_by_pattern)
            for start, guesses in matches
        ]


def _prefix_costs(patterns: Iterable[list[Segment]]) -> array:
    """Return each prefix's minimum cost. Stores only costs, as a value may be megabytes long."""
    costs = array("d", [0.0])
    for matches in patterns:
        match_costs = [costs[segment.start] + segment.cost for segment in matches]
        costs.append(min([costs[-1] + CHARACTER_COST, *match_costs]))
    return costs


def _match_words(
    value: str, ranks: Mapping[str, int]
) -> Iterator[list[tuple[int, int]]]:
    """Match words, scored as rank times case variants and doubled if reversed or in leetspeak."""
    lowered = value.translate(
        {ord(character): character.lower()[0] for character in set(value)}
    )
    decoded = lowered.translate(LEET_SUBSTITUTIONS)
    for end in range(1, len(value) + 1):
        matches = []
        for start in range(max(end - MAX_WORD_LENGTH, 0), end - 1):
            word = lowered[start:end]
            guesses = ranks.get(word) or 2 * ranks.get(
                decoded[start:end], ranks.get(word[::-1], 0)
            )
            if guesses:
                matches.append(
                    (
                        start,
                        guesses
                        * _count_shift_variants([*map(str.isupper, value[start:end])]),
                    )
                )
        yield matches


def _match_dates(value: str) -> Iterator[list[tuple[int, int]]]:
    """Match dates, scored by the number of possible dates in the same format."""
    matches_by_end: dict[int, list] = {}
    for start, character in enumerate(value):
        for pattern, count in DATE_PATTERNS if character in string.digits else ():
            if match := pattern.match(value, start):
                matches_by_end.setdefault(match.end(), []).append((start, count))
        yield matches_by_end.pop(start + 1, [])


def _match_repeats(value: str) -> Iterator[list[tuple[int, int]]]:
    """Match repeats of the preceding characters. Only the period and length need to be guessed."""
    lengths = [0] * (MAX_REPEAT_PERIOD + 1)
    for position, character in enumerate(value):
        matches = []
        for period in range(1, min(position, MAX_REPEAT_PERIOD) + 1):
            lengths[period] = (
                lengths[period] + 1 if value[position - period] == character else 0
            )
            if lengths[period] >= period:
                matches.append(
                    (position + 1 - lengths[period], period * lengths[period])
                )
        yield matches


def _match_walks(value: str) -> Iterator[list[tuple[int, int]]]:
    """Match keyboard walks, scored by possible start keys, length, turns and Shift variants."""
    for end in range(1, len(value) + 1):
        matches, straight_runs, next_step = [], 0, None
        for start in range(end - 2, max(end - MAX_WALK_LENGTH, 0) - 1, -1):
            if (step := _step_direction(value[start], value[start + 1])) is None:
                break
            straight_runs = straight_runs + (step != next_step)
            next_step = step
            shift_variants = _count_shift_variants(
                [key in SHIFTED_KEYS for key in value[start:end]]
            )
            num_walks = (
                len(SHIFTED_KEYS)
                * (end - start)
                * len(ADJACENT_KEY_OFFSETS) ** (straight_runs - 1)
            )
            matches.append((start, num_walks * shift_variants))
        yield matches


def _step_direction(key: str, next_key: str) -> tuple[int, int] | None:
    """Return the direction between adjacent keys, falling back to alphabetical adjacency."""
    if key not in KEY_POSITIONS or next_key not in KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = KEY_POSITIONS[key], KEY_POSITIONS[next_key]
    if (step := (next_row - row, next_column - column)) in ADJACENT_KEY_OFFSETS:
        return step
    delta = ord(next_key) - ord(key)
    return (
        (0, delta)
        if abs(delta) == 1 and {key, next_key} <= set(string.ascii_letters)
        else None
    )


def _count_shift_variants(shifted: list[bool]) -> int:
    """Count the Shift variants tried to reach this one: none, first key or all keys, then mixed."""
    num_shifted = sum(shifted)
    if num_shifted == len(shifted) or num_shifted == shifted[0]:
        return 2 if num_shifted else 1
    return sum(
        comb(len(shifted), count)
        for count in range(min(num_shifted, len(shifted) - num_shifted) + 1)
    )
