"""Spans of personal data against plain patterns. All addresses and numbers are made up for the test."""

import random
import re

from lakeshelf.llm import pii


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
]


def test_base_kinds_equal_the_plain_patterns():
    draw = random.Random(1)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "23", "4111 1111 1111 1111", "255", "300", "(0)", "x@y.zz", "10.0.0.1",
             "+44 20 7946 0000", "\n", "é", "call ", "00", "79927398713"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 14)))
        expected = sorted((m.start(), m.end(), kind) for kind, pattern, valid in PLAIN for m in re.finditer(pattern, text) if valid(m[0]))
        assert sorted(s for s in pii.find_spans(text) if s[2] in pii.BASE_KINDS) == expected, text


def test_local_numbers_stay_clear_of_other_spans():
    others = [(0, 9, "email"), (2, 4, "ip"), (20, 25, "card")]
    spans = [(9, 12, "local_phone"), (5, 10, "local_phone"), (13, 20, "local_phone"), (18, 21, "local_phone"), (25, 30, "local_phone")]
    assert [s[0] for s in pii.apart(spans, others)] == [9, 13, 25]
    assert pii.apart(spans, []) == spans


def test_a_long_contact_list_is_read_in_one_pass():
    text = "".join(f"name{i}@shelf.example call 555-{i % 1000:03}-{i % 10_000:04}\n" for i in range(60_000))
    found = pii.find_spans(text)
    assert [sum(kind == k for _, _, kind in found) for k in ("email", "local_phone")] == [60_000, 60_000]
