"""Equal texts, repeated stretches and ranked search against brute force, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tickmart.llm import exact_dedup, jobs, ranked_search, repetition
from tickmart.session import ship_package

DOCS = "doc_id long, text string, row long, bare string, recipe string, runs string, n long"


@pytest.fixture(scope="module")
def session(spark):
    ship_package(spark)
    return spark


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", "x", "x", 1) for i, t in rows], DOCS)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


EQUAL = [
    (5, "a b\tc"), (3, "abc"), (9, "a b c "), (7, " a b c"), (1, "ab"), (2, None), (4, ""), (6, " \x0b\x0c\r\n"),
    (8, "a\xa0bc"), (10, "é 漢 😀"), (11, "é漢😀"), (12, "lorem ipsum, " * 3000), (13, "lorem  ipsum,\n" * 3000),
    (14, "lorem ipsum, " * 3000 + "."), (15, "x" * 9000), (15, "x" * 9000), (None, "x" * 9000), (None, "once"),
]


def check_equal(found):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, text in EQUAL:
        groups.setdefault(digest(bare(text)), []).append((-len(text or ""), i is None, i or 0, i))
    rows = found.collect()
    assert len(rows) == len(EQUAL)
    for row in rows:
        group = groups[row.text_sha256]
        assert row.doc_id in [m[3] for m in group]
        assert (row.keep_id, row.group_size) == (min(group)[3], len(group))
        assert not row.kept or row.doc_id == row.keep_id
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(groups.keys())  # one row of each group


def test_equal_texts_are_grouped(session):
    check_equal(exact_dedup.group_equal_texts(session, documents(session, EQUAL)))
    assert exact_dedup.group_equal_texts(session, documents(session, [])).count() == 0


def test_clashing_identifiers_are_made_anew(session, monkeypatch):
    good, tried = exact_dedup._identifier, set()

    def clashing(chunk, attempt):
        tried.add(attempt)
        found = good(chunk, attempt)
        return found if attempt == 2 else found.withField("a", found.a % 2).withField("b", found.b % 2)

    monkeypatch.setattr(exact_dedup, "_identifier", clashing)
    check_equal(exact_dedup.group_equal_texts(session, documents(session, EQUAL)))
    assert tried == {0, 1, 2}


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_a_comparison_of_all_words():
    rng = random.Random(21)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.randint(0, 40))]
        unit, at = words[: rng.randint(0, 6)], rng.randint(0, len(words))
        words[at:at] = unit * rng.randint(0, 8) + unit[:2]
        assert repetition.find_runs(words) == runs_by_hand(words)


def test_runs_of_stretches_whose_hashes_clash():
    signs = [0]
    while len(signs) < 2048:  # each half is the other one with both signs exchanged
        signs += [1 - s for s in signs]
    words = [b"%d" % s for s in signs + [1 - s for s in signs] * 4 + [2] * 7]
    assert repetition.find_runs(words) == [(2048, 8192, 2048), (10240, 7, 1)]


def test_summary_of_runs(session):
    texts = [None, "", "one", "a b " * 5 + "c", "x " * 6 + "y\ty\ny y y y z", "no no no no no", "é " * 7 + "É", "w " * 30_000]
    rows = jobs.summarise_runs(session, documents(session, enumerate(texts))).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (0, None, None, None, None), (0, None, None, None, None), (0, None, None, None, None), (1, 0, 10, 2, 5000),
        (2, 0, 6, 1, 6000), (0, None, None, None, None), (1, 0, 7, 1, 7000), (1, 0, 30_000, 1, 30_000_000),
    ]
    left = ["", "", "one", "a b c", "x y z", "no no no no no", "é É", "w"]
    assert [r.collapsed_sha256 for r in rows] == [digest(t) for t in left]
    assert rows[4].runs_sha256 == digest("0,6,1\n6,6,1\n") and rows[0].runs_sha256 == digest("")
    assert jobs.summarise_runs(session, documents(session, [])).count() == 0


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def best_by_hand(docs, text, k):
    counts = [(i, Counter(TERM.findall((t or "").lower()))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, size = len(counts), sum(n for *_, n in counts)
    having = Counter(t for _, c, _ in counts for t in c)
    found = []
    for i, own, n in counts:
        score = 0
        for term in TERM.findall(text.lower()):
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * having[term] + 1)))
            score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * (25 + 75 * n * total // size)))
        if score and i is not None:
            found.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]


@pytest.mark.parametrize("at_once", [256, 7])
def test_ranking_equals_scores_of_all_documents(session, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "_QUERIES_AT_ONCE", at_once)
    rng = random.Random(22)
    vocabulary = ["".join(rng.choice("abcdé漢1") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    text = lambda n: " ".join(vocabulary[min(int(rng.paretovariate(0.6)), 299)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)]  # ties
    docs += [(500, None), (501, "..."), (502, "a " * 50_000), (None, "abc")]
    items = {i: text(rng.randint(1, 30)) for i in range(20)} | {20: docs[7][1], 21: "unseen-words", 22: "", 23: "a a a-b_a"}
    queries = session.createDataFrame(
        [*items.items(), (0, items[0]), (24, None), (None, "a")], "item_id long, text string"
    )
    found = {i: [] for i in items}
    for row in ranked_search.search(session, documents(session, docs), queries).collect():
        found[row.item_id].append((row["rank"], row.doc_id, row.score))
    assert {i: sorted(rows) for i, rows in found.items()} == {i: best_by_hand(docs, t, 10) for i, t in items.items()}


def test_search_in_or_for_nothing(session):
    queries = session.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(session, documents(session, []), queries).count() == 0
    assert ranked_search.search(session, documents(session, [(1, "a")]), queries.limit(0)).count() == 0
