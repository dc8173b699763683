"""Token alignment against a plain version on whole texts. All texts are made up for the tests."""

import collections
import os
import random
import re

import numpy as np
import pytest

from quillstat.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "Übergrößen", "naïve", "12345", "foo_bar", "x=1;", "émigré's", "don't", "漢字", "🙂🙂", "<|endoftext|>", "</s>", "a\tb", "\r", "　", "\x1c!", "é", "\x00"]
    found = ["".join(rng.choice(words) + rng.choice((" ", " ", "  ", "\n", "\n\n ", "", ".\n", "\t ")) for _ in range(rng.randrange(1, 40))) for _ in range(150)]
    return [*found, *found[:9], "", None, " ", "\n", "  \n x ", "a▁b", "a " * 5000, "word" * 3000]


def plain(texts):
    """The groups and links of every text, each encoded as a whole."""
    aligner = token_alignment.TokenAligner(*FILES)
    result = []
    for text in texts:
        text = text or ""
        ids_a, ids_b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
        whole = b"".join(aligner.bytes_b[i] for i in ids_b)
        if not text or whole != (" " + text).encode():
            result.append(("", collections.Counter()))
            continue
        spans, at = [], 0
        for i in ids_a:
            spans.append((at, at := at + int(aligner.sizes_a[i]), i))
        others, at = [], 0
        for i in ids_b:
            others.append((at, at := at + len(aligner.bytes_b[i]), i))
        both = {e for _, e, _ in spans} & {e for _, e, _ in others}
        groups, links, start = [], collections.Counter(), 0
        for end in sorted(both):
            a, b = ([t for t in side if start < t[1] <= end] for side in (spans, others))
            groups.append("|".join(",".join(str(t[2]) for t in side) for side in (a, b)))
            links.update((x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1])
            start = end
        result.append((";".join(groups), links))
    return result


def test_groups_and_links_match_whole_texts(spark, texts):
    expected = plain(texts)
    held = collections.Counter(pair for _, links in expected for pair in links)
    most = collections.Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    wanted = []
    for i, (groups, links) in enumerate(expected):
        parts = [g.split("|") for g in groups.split(";")] if groups else []
        best = sum(n for pair, n in links.items() if held[pair] == most[pair[0]])
        tokens = [sum(len(p[side].split(",")) for p in parts) for side in (0, 1)]
        wanted.append((i, *tokens, len(parts), groups, sum(links.values()), best, sum(n * held[p] for p, n in links.items())))
    rows = [(i, text, i, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links long, n_links string").repartition(3)
    found = token_alignment.score_links(token_alignment.align_tokens(docs, *FILES))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, found.collect())) == wanted
    assert token_alignment.score_links(token_alignment.align_tokens(docs.limit(0), *FILES)).count() == 0


def test_labels_join_tokens_between_common_cuts():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(size - 1) < p) + 1, size) for p in (0.5, 0.3))
        labels_a, labels_b = token_alignment.group_labels(a, b)
        cuts = np.intersect1d(a, b)
        for ends, labels in ((a, labels_a), (b, labels_b)):
            assert np.array_equal(b[labels - len(a)], cuts[np.searchsorted(cuts, ends)])


def test_a_full_memory_is_forgotten(monkeypatch, texts):
    monkeypatch.setattr(token_alignment, "_MEMORY", 10)
    aligner = token_alignment.TokenAligner(*FILES)
    fresh = [aligner.align([text])[0][0] for text in texts]
    assert fresh == [groups for groups, _ in plain(texts)]
    assert not re.search("[^0-9,|;]", "".join(fresh))
