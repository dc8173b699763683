"""Spelling variants against a plain version. All words are made up for the tests."""

import collections
import random
import re

import pytest

from quillstat.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, least_length=6, least_count=5, ratio=5):
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = collections.Counter("".join(c.lower() if c.isascii() else c for c in w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    forms, rows = {}, set()
    others = {w: [x for x in counts if near(w, x)] for w in counts}
    for word, n in counts.items():
        best = min(others[word], key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(others[word]), counts.get(forms[word])))
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdéÉßll", k=rng.randrange(5, 9))) for _ in range(150)] + ["x" * 3000, "x" * 2999]
    for word in words[:60]:
        i = rng.randrange(len(word))
        words += [word[:i] + rng.choice(("", "z", word[i] * 2)) + word[i + 1 :] for _ in range(3)]
    weights = [5 ** rng.randrange(6) for _ in words]
    found = [" ".join(rng.choices(words, weights, k=500)) for _ in range(30)]
    found += [" ".join(w for w in words for _ in range(5)), " ".join(words[:40] * 30).upper().replace("É", "É"), None, "", "12 345", found[0]]
    return found


@pytest.mark.parametrize("filter_words", [spelling.FILTER_WORDS, 50])
def test_variants_match_all_pairs(spark, texts, filter_words):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string").repartition(3)
    found = spelling.group_variants(docs, filter_words=filter_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert {tuple(r) for r in rows} == plain(texts) and len(rows) == len(plain(texts))
    assert sum(r["form"] is not None for r in rows) > 10


def test_long_ways_are_followed(spark):
    pairs = [(f"w{i}", f"w{i + 1}") for i in range(20)] + [("side", "w3")]
    found = {r["word"]: r["root"] for r in spelling.follow(spark.createDataFrame(pairs, "word string, form string")).collect()}
    assert found == {word: "w20" for word, _ in pairs}


def test_an_empty_table_has_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
