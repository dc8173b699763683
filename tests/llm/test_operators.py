"""The training-data operators on small invented rows, against brute-force versions.

All texts, addresses and numbers below are made up for the tests."""

import collections
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillstat.llm import decontaminate, jaccard_join, main_text, packing, passage_graph, personal_data, quality, repeats, suffixes, toxicity, vector_search
from quillstat.llm.blocks import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, hashes string"


@pytest.fixture(scope="module")
def texts():
    """Random texts with shared passages, near copies, repeated rows, nulls and empty texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice((1, 3, 5, 40, 120)))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    near = [" ".join(rng.choices(vocabulary, k=1) + base[i].split()[1:]) for i in range(0, 40, 3)]
    found = base + near + [f"{t}\n{passage} end" for t in base[:6]] + base[:4] + [passage.upper(), "", "  ", None, None]
    return [(i if i % 17 else None, t, "kept") for i, t in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_all_pairs(docs, texts):
    sets = [shingles(t) for _, t, _ in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [min((texts[j][0] for j in range(len(texts)) if group[j] == g and texts[j][0] is not None), default=None) for g in group]
    expected = collections.Counter((t[0], len(s), i) for t, s, i in zip(texts, sets, ids))
    others = ["component", "bits", "prefix", "matches", "set_id", "text_key"]
    named = docs.select("doc_id", "text", *[F.lit(c).alias(c) for c in others])
    found = jaccard_join.link_similar(named).collect()
    assert collections.Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected
    assert all(r[c] == c for r in found for c in others)


def test_large_groups_of_near_copies_are_linked_like_all_pairs(spark):
    """Copies of one text with so many changed words that only some pairs are similar enough."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"x{rng.randrange(10**6)}" if rng.random() < p else w for w in base) for p in (0.01, 0.02, 0.03) for _ in range(40)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 3 < len(set(group)) < 110
    found = jaccard_join.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_removed_words_are_those_in_repeated_windows(docs, texts):
    lists = [WORD.findall(t or "") for _, t, _ in texts]
    counts = collections.Counter(tuple(w[i : i + 35]) for w in lists for i in range(len(w) - 34))
    expected = collections.Counter()
    for (doc, _, _), words in zip(texts, lists):
        gone = {i + k for i in range(len(words) - 34) if counts[tuple(words[i : i + 35])] > 1 for k in range(35)}
        expected[doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = passage_graph.remove_repeats(docs.select("doc_id", "text")).collect()
    assert collections.Counter(map(tuple, found)) == expected


def test_repeated_passages_are_found_whole(docs, texts):
    lists = [WORD.findall(t or "") for _, t, _ in texts]
    counts = collections.Counter(tuple(w[i : i + 50]) for w in lists for i in range(len(w) - 49))
    expected = collections.Counter()
    for (doc, _, _), words in zip(texts, lists):
        covered = {i + k for i in range(len(words) - 49) if counts[tuple(words[i : i + 50])] > 1 for k in range(50)}
        if covered:
            expected[doc, len(covered)] += 1
    rows = suffixes.repeated_passages(docs).collect()
    assert collections.Counter((r["doc_id"], sum(p["end"] - p["start"] for p in r["passages"])) for r in rows) == expected


def test_passages_behind_longer_one_sided_matches_are_found(spark):
    rng = random.Random(8)
    rows, expected = [], {}

    def own(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    while len(rows) < 160:
        shared = own(52)
        if repeats.anchors(words_of(pa.array([" ".join(shared)])), 12, 50)[2].tolist() != [20]:
            continue
        left, right, anchor = own(40), own(40), shared[20:32]
        expected |= {len(rows): (40, 92), len(rows) + 1: (40, 92)}
        for words in (left + shared + right, own(40) + shared + own(40), own(60) + anchor + shared[32:] + right[:10] + own(30), own(30) + left[-10:] + shared[:32] + own(60)):
            rows.append((len(rows), " ".join(words)))
    found = suffixes.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r["passages"][0]) for r in found} == expected


def test_leaks_by_containment(spark, docs, texts):
    items = [(1, texts[2][1]), (2, " ".join(texts[45][1].split()[:30])), (3, None), (4, "not in any document at all"), (5, "")]
    expected = collections.Counter(
        (doc, item) for doc, text, _ in texts for item, wanted in items
        if shingles(wanted) and len(shingles(wanted) & shingles(text)) >= 0.75 * len(shingles(wanted)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(docs, tests).select("doc_id", "item_id").collect()
    assert collections.Counter(map(tuple, found)) == expected
    assert decontaminate.without_leaks(docs, tests.limit(0)).count() == len(texts)


def test_highest_products_match_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 420)] + [(500, None), (550, [float("nan")] * 6), (600, [None] + [1.0] * 5)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = vector_search.whole_vectors(table, "embedding", 256)
    rows = {r["vec_id"]: np.array(r["embedding"]) for r in whole.collect()}
    assert len(rows) == 420
    expected = []
    for query in (i for i in rows if i % 50 == 0):
        scores = sorted(((-int(v @ rows[query]), i) for i, v in rows.items() if i != query))[:5]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    found = vector_search.highest_products(whole, F.col("vec_id") % 50 == 0, pivots=8, group=3, block=100)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.highest_products(whole.limit(0), F.lit(True)).count() == 0


def test_repeated_ids_do_not_hide_neighbours(spark):
    rows = [(0, [1000, 0, 0])] * 12 + [(i, [500 - i, 100 * (i % 3), 100]) for i in range(1, 40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    expected = sorted((-1000 * v[0], i) for i, v in rows if i)[:5]
    found = vector_search.highest_products(table, F.col("vec_id") == 0, pivots=51).orderBy("rank").collect()
    assert [(-r["score"], r["vec_id"]) for r in found] == expected


def test_sequences_hold_as_many_pieces_as_fit():
    counts = np.zeros(2049, dtype=np.int64)
    counts[500], counts[349] = 2000, 3000
    plan = packing.bin_completion(counts, 2048)
    assert sum(times for _, times in plan) == 1000
    placed = sum(times * np.bincount(filling, minlength=2049) for filling, times in plan)
    assert (placed == counts).all() and all(sum(filling) <= 2048 for filling, _ in plan)


def test_packing_places_every_piece_once(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, capacity=128)
    rows = packing.pack(pieces, capacity=128).collect()
    places = collections.defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and r["hashes"] == "kept"
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert len(places) <= 1.1 * sum(r["length"] for r in rows) / 128 + 1
    assert packing.pack(pieces.limit(0), capacity=128).count() == 0


def test_plain_words_get_the_tokenizers_own_ids():
    encoder = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's DON'T Élan ÀÉ!! 12ab x_y naïvé", "a\n\tb  c ***", "", "ΣΑΣ 'S ß"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_personal_data_spans():
    text = "mail a.b@mail.example.com, 10.0.0.1 or 999.1.1.1, card 4111-1111-1111-1111; +1 (234) 555-1234"
    plain, every = personal_data.all_spans(text)
    assert [(k, text[a:b]) for k, a, b in plain] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111-1111-1111-1111"), ("phone", "+1 (234) 555-1234")]
    assert every == plain
    hidden = "write to jo at mail dot example dot com or plus one two three four five six seven eight nine"
    plain, every = personal_data.all_spans(hidden)
    assert plain == [] and [hidden[a:b] for _, a, b in every] == ["jo at mail dot example dot com", "plus one two three four five six seven eight nine"]
    assert personal_data.masked(hidden, every) == "write to [EMAIL] or [PHONE]"
    assert personal_data.all_spans(None) == ([], [])


@pytest.mark.parametrize("hidden", [
    "jane {at} example.com", "jane <at> example.com", "jane ( at ) example.com", "jane [ AT ] example.com", "jane@example{.}com",
    "plus trois trois un deux trois quatre cinq six sept huit neuf", "plus vier neun eins zwei drei vier fünf sechs sieben acht null",
    "más tres cuatro uno dos tres cuatro cinco seis siete ocho nueve", "plus trois trois une zéro deux quatre cinq six sept huit neuf",
])
def test_disguises_are_found_whatever_else_the_text_holds(hidden):
    """The addresses and numbers are made up for the test."""
    text = f"xx: {hidden}; yy"
    assert [text[a:b] for _, a, b in personal_data.all_spans(text)[1]][-1:] == [hidden]


def test_plain_spans_are_those_of_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(n) <= 255 for n in found.split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "@", ".", "-", " ", "+", "(", "1", "0", "25", "4111", "1.2.3.4", "b.c", "é"], k=rng.randrange(40)))
        expected = {(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m[0])}
        assert set(personal_data.plain_spans(text)) == expected


def test_long_texts_take_linear_time():
    """The addresses are made up for the test."""
    start = time.process_time()
    assert personal_data.all_spans("(at" + " " * 1_000_000 + "x") == ([], [])
    plain, every = personal_data.all_spans("a@b.example " * 50_000 + "jane (at) example.com " * 50_000)
    assert len(plain) == 50_000 and len(every) == 100_000
    assert main_text.main_text("<p>text</p><a " + '""' * 10_000) == "text"
    assert main_text.main_text("<p>text</p>" + "<a href=\"x" * 10_000).startswith("text")
    assert main_text.main_text("<div>" * 20_000 + "deep</section>" * 20_000).startswith("deep")
    assert time.process_time() - start < 30


BODY = "<h1>Title</h1><p>" + "A long sentence of the article, told in plain words. " * 8 + "</p>"


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar">{BODY}</div>',
    f'<article><div class="entry-header">{BODY[:14]}</div>{BODY[14:]}</article>',
    f'<div class="related-work">{BODY}</div><div class="related"><p>More pages</p></div>',
    f'<div id="menu">{BODY}</div><div class="ad">Buy this</div>',
f"<h1 title='a > b' class=x>{BODY[4:]}",
    # Without any names, only density tells the lists of links from the article.
    f"<div><div><a href=a>Home</a> <a href=b>News</a> <a href=c>Sport</a></div><div>{BODY}</div><div><a href=d>About</a> <a href=e>Contact</a></div></div>",
])
def test_articles_of_common_layouts(page):
    wanted = " ".join(re.sub("<[^>]*>", " ", BODY).split())
    assert main_text.main_text(f"<html><body>{page}</body></html>") == wanted


def test_main_text():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=x>menu</a></nav>
      <div class="ad">buy</div><article><h1>Head &amp; line</h1><p><b>One<br>two</b> three<p>Four   five</article>
      <div id="comments"><p>A long comment by a reader that is no part of the text</div><footer>foot</footer>"""
    assert main_text.main_text(page) == "Head & line One two three Four five"
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_classifiers_learn_their_classes():
    rng = random.Random(2)
    clean = [" ".join(rng.choices(["river", "stone", "light", "walks", "under"], k=40)) for _ in range(60)]
    loud = [" ".join(w.upper() + "!!" for w in t.split()) for t in clean]
    model = quality.fit([*((t, 1) for t in clean[:40]), *((t, 0) for t in loud[:40])])
    assert (model.score(clean[40:]) > 0.5).all() and (model.score(loud[40:]) < 0.5).all()
    assert 0 <= model.score([None])[0] <= 1 and quality.fit([]).score(["x"])[0] == 0.5
    rude = [f"{t} blockhead {t}" for t in clean]
    counts, bad = collections.Counter(), collections.Counter()
    for text in clean[:40] + rude[:40]:
        counts.update(toxicity.word_list(text))
    for text in rude[:40]:
        bad.update(toxicity.word_list(text))
    words = toxicity.word_model([(w, bad[w], n) for w, n in counts.items()])
    assert all(words.passages(r)[1] < words.passages(c)[1] for r, c in zip(rude[40:], clean[40:]))
