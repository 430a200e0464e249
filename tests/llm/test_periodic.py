"""Repetitive stretches, against looking at every period at every place. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from mobility.llm import periodic


def runs_by_period(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            smaller = any(all(part[i] == part[i + p] for i in range(length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda x: (x[0], x[2]))


def test_runs_equal_trying_every_period():
    rng = random.Random(5)
    for _ in range(600):
        n, kinds = rng.randrange(70), rng.choice([1, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.6:
            first = rng.randrange(n)
            period = 1 + rng.randrange((n - first) // 3 + 1)
            words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        assert [tuple(x) for x in periodic.word_runs(np.array(words, np.int64)).tolist()] == runs_by_period(words)


def test_long_periods_and_self_similar_sequences():
    period = list(range(500))
    assert periodic.word_runs(np.array([7000, *period * 5, 8000])).tolist() == [[1, 2500, 500]]
    words = [bin(i).count("1") % 2 for i in range(600)]
    assert [tuple(x) for x in periodic.word_runs(np.array(words)).tolist()] == runs_by_period(words)


TEXTS = ["a b a b a b a b c", "x x x x x", "y " * 6, None, "", " \n ", "A a A a A a A a", "é é " * 6, "a b a b a b a b c"]


def test_repeats_leave_the_text(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], 1)], "doc_id long, text string, runs int")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic.find_runs(docs).collect()}
    runs = [(0, 8, 2)]
    assert found == {
        0: (runs, "a b c"), 1: ([], "x x x x x"), 2: ([(0, 6, 1)], "y"), 3: ([], ""), 4: ([], ""), 5: ([], ""), 6: (runs, "A a"),
        7: ([(0, 6, 1)], "é é"), 8: (runs, "a b c"), None: (runs, "a b c"),
    }


@pytest.mark.parametrize("text, longest", [("q " * 8 + "a b " * 4, (0, 8, 1, 8000)), ("one two", (None,) * 4), ("a b c " * 4 + "a", (0, 13, 3, 4333))])
def test_report_names_the_longest_run(spark, text, longest):
    row = periodic.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.start, row.length, row.period, row.exponent_milli) == longest


def test_report_on_an_empty_table(spark):
    assert periodic.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
