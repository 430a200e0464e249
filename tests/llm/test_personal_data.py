"""Personal data, against plain regular expressions and on made-up texts. All names, numbers and addresses are invented."""

from __future__ import annotations

import random
import re

import numpy as np

from mobility.llm import personal_data

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits[::-1])]
    tests = {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in found.split("."))}
    tests |= {"card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}
    return tests[kind]


def test_fixed_formats_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices(rng.choice(["a@.-b 1", "12.5 +", "1 -+()", "a@b.cé", " 0123456789-"]), k=rng.randrange(60)))
        expected = [(k, *m.span()) for k, p in FORMATS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.base_spans(text) == expected, text


def test_long_texts_take_time_in_proportion():
    for part in ("a", "1", "a.", "1.", "1 ", "+1", "@a", "A b "):
        text = part * 200_000
        personal_data.candidates(text, personal_data.base_spans(text))


def test_reliabilities_follow_agreement():
    """Made-up votes: two labelers are right nine times of ten, and one votes at random."""
    rng = np.random.default_rng(0)
    seen: dict = {}
    for personal in rng.random(20_000) < 0.3:
        right = 1 if personal else -1
        given = [right if rng.random() < 0.9 else -right for _ in range(4)] + [int(rng.choice([-1, 1])), 0, 0]
        key = ("number", tuple(given))
        seen[key] = seen.get(key, 0) + 1
    share, chance = personal_data.reliabilities(seen)
    assert abs(share["number"] - 0.3) < 0.03
    assert abs(chance[0, 2, 1] - 0.9) < 0.03 and abs(chance[4, 2, 1] - 0.5) < 0.05


def texts(rng: random.Random, n: int) -> list[tuple[str, set[str]]]:
    """Made-up lines with the personal data that stands in each."""
    out = []
    for _ in range(n):
        number = f"({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        code = str(rng.randrange(10**8, 10**9))
        out += [(f"please call my mobile {number} after six", {number}), (f"see catalog item {code} on that page", set())]
    return out


def test_further_spans_are_found(spark):
    rows = texts(random.Random(3), 150)
    extra = [(None, "to a.b@example.com"), (901, None), (902, ""), (903, "write to kim.lee [at] example [dot] com soon")]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(rows)] + [(i, t, "x") for i, t in extra], "doc_id long, text string, spans string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == len(rows) + 4 and found[901] == found[902] == []
    assert [tuple(x)[:3] for x in found[None]] == [("email", 3, 18)]
    right = sum({t[x.start : x.end] for x in found[i]} == personal for i, (t, personal) in enumerate(rows))
    assert right >= 0.95 * len(rows)


def test_no_texts(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
