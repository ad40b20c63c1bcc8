"""Spelling variants against a comparison of all pairs of small made-up words."""

import random
from collections import Counter

import pytest

from orderlake.llm import spelling_variants as V


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, times=10):
    out = {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= times * n else None
        out[word] = [form, word, n, len(near), -near[0][0] if form else None]
    for word, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {word: tuple(row) for word, row in out.items()}


@pytest.mark.parametrize("largest", [5000, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, largest, monkeypatch):
    rng = random.Random(4)
    words = {"".join(rng.choice("abß") for _ in range(rng.randrange(1, 9))): rng.choice([2, 3, 20, 30, 300, 4000]) for _ in range(260)}
    words |= {"aaaaaaa": 5, "aaaaaaaa": 60, "aaaaaaaaa": 700, "aaaaaaaaaa": 70_000, "aabbaab" * 700: 2, "aabbaab" * 700 + "b": 90}
    monkeypatch.setattr(V.near_words, "__defaults__", (largest,))
    rows = [*words.items(), ("rare", 1), ("", 9), (None, 9)]
    found = V.group_variants(spark.createDataFrame(rows, "word string, n int")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == plain(words) and len(found) == len(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Letters letters LETTERS short", "ÉCOLIERS écoliers École×÷s", "x" * 40000 + " tail-letters", "letters\tletters"]
    found = V.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), held=2).collect()
    expected = Counter({"letters": 6, "Écoliers": 1, "écoliers": 1, "École×÷s": 1, "x" * 40000: 1})
    assert {r.word: r.n for r in found} == dict(expected)


def test_no_words_give_no_rows(spark):
    assert V.group_variants(spark.createDataFrame([], "word string, n int")).count() == 0
