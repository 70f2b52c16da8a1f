"""The patterns for personal data against their definitions, on random text. All data are made up for the tests."""

import random
import re

from staylens.llm.pii import base_spans


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def defined(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part[-200:]) <= 255 for part in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (pattern, holds) in enumerate(rules) for m in re.finditer(pattern, text) if holds(m)]


def test_patterns_equal_their_definitions_on_random_text():
    rnd = random.Random(5)
    pieces = ["@", ".", "-", "+", " ", "(", ")", "a", "b.c", "0", "1", "25", "255", "256", "0000", "4539 1488 0343 6467", "10.0.0.1", "+44 20 7946 0958", "me@x.org", "é"]
    for _ in range(20_000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 14)))
        assert base_spans(text) == defined(text), text


def test_long_runs_of_digits():
    assert base_spans("0" * 5000 + ".1.1.1") == [(1, 0, 5006)]
    assert base_spans("9" * 5000 + ".1.1.1") == []
