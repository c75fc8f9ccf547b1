"""Benchmark leaks, ranked search and spelling variants against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.llm import leaks, lexical, spelling
from tests.llm.conftest import LETTERS, made_up_rows

ITEM = "item_id long, text string, n_hit int"


def plain_terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LETTERS))


@pytest.fixture(scope="module")
def items(spark):
    """Made-up items: passages of the invented documents, a short one, and odd rows."""
    texts = {r[0]: r[1] for r in made_up_rows()}
    taken = [" ".join(texts[6].split()[20:45]).upper(), texts[10] + "!", "a (common) closing, line", "one", "same same", texts[19][:400]]
    rows = [*enumerate(taken), (6, None), (7, ""), (8, " .?! "), (0, taken[0]), (None, taken[1]), (9, "nowhere to be found")]
    return [(i, text, 1) for i, text in rows]


def test_leaks_match_all_windows(spark, odd_docs, items):
    got = leaks.find_leaks(odd_docs, spark.createDataFrame(items, ITEM))
    rows = {r.doc_id: r for r in got.collect()}
    assert got.columns == [*odd_docs.columns, "n_words", "n_hit", "leaks", "leaked_items"] and len(rows) == len(made_up_rows())
    assert sum(r.n_hit > 0 for r in rows.values()) > 5
    for doc_id, text, *_ in made_up_rows():
        words, hit, held = plain_terms(text), set(), set()
        for item_id, item, _ in items:
            item = plain_terms(item)
            size = min(10, len(item))
            for window in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ():
                at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) == window]
                hit.update(j for i in at for j in range(i, i + size))
                held |= {str(item_id)} if at and item_id is not None else set()
        row = rows[doc_id]
        assert (row.n_words, row.n_hit, row.leaked_items) == (len(words), len(hit), sorted(held))
        assert [j for first, last in row.leaks for j in range(first, last + 1)] == sorted(hit)


def test_windows_are_searched_in_parts_alike(spark, odd_docs, items, monkeypatch):
    benchmark = spark.createDataFrame(items, ITEM)
    found = lambda: {(r.doc_id, r.n_hit, *r.leaked_items) for r in leaks.find_leaks(odd_docs, benchmark).collect()}
    whole = found()
    monkeypatch.setattr(leaks, "MAX_WINDOWS", 150)
    assert found() == whole


def test_leaks_are_cut_out_and_leaked_documents_go(spark):
    passage = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"
    own = " ".join(f"own{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, f"{own} -- {passage.upper()}; the (end)."), (2, passage), (3, None), (4, ""), (5, " ... "), (None, own)],
        "doc_id long, text string",
    ).withColumn("leaks", F.lit("kept"))
    left = leaks.remove_leaks(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"{own}; the (end).", 3: None, 4: "", 5: " ... ", None: own}


def best_documents(docs, items, best):
    terms = {i: Counter(plain_terms(text)) for i, text, *_ in docs if i is not None}
    n_docs, length = sum(map(bool, terms.values())), sum(c.total() for c in terms.values())
    holding = Counter(term for counts in terms.values() for term in counts)
    rows = set()
    for item_id, text in {(i, text) for i, text, _ in items}:
        scores = []
        for doc_id, counts in terms.items():
            slow = 75 + 25 * counts.total() * n_docs // length
            score = 0
            for term in plain_terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * slow))
            scores.append((-score, doc_id))
        rows |= {(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:best]) if score}
    return rows


@pytest.mark.parametrize("cells", [1, 1 << 24])
def test_best_documents_match_a_full_scan(spark, odd_docs, items, monkeypatch, cells):
    monkeypatch.setattr(lexical, "CELLS", cells)  # blocks of one document, or all in one
    monkeypatch.setattr(lexical, "DEPTH", 1)
    queries = spark.createDataFrame(items, ITEM)
    got = [tuple(r) for r in lexical.search(odd_docs, queries, best=3).collect()]
    expected = best_documents(made_up_rows(), items, 3)
    assert set(got) == expected and len(got) == len(expected) > 10


def test_search_meets_few_documents_where_the_best_stand_out():
    rng = np.random.default_rng(2)
    impacts = np.sort(rng.integers(1, 1000, (2, 5_000)), axis=1)[:, ::-1]
    impacts[:, :3] += 10_000
    docs, terms = np.tile(np.arange(5_000), 2), np.repeat([0, 1], 5_000)
    block = lexical.Block(np.arange(5_000), docs, terms, impacts.ravel(), 2)
    read = []

    class Noted(np.ndarray):
        def __getitem__(self, at):
            read.append(np.size(at[1]) if isinstance(at, tuple) else 0)
            return np.asarray(self)[at]

    block.direct = block.direct.view(Noted)
    scores, ids = block.search(np.array([0, 1]), np.array([1, 1]), (np.empty(0, int), np.empty(0, int)), 3)
    assert sorted(ids) == [0, 1, 2] and sum(read) < 100


def test_variants_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("abcé"), rng.integers(4, 8))): int(5 ** rng.uniform(0, 6)) for _ in range(700)}
    words |= {"aaaaaa": 40, "aaaaa": 40, "x" * 3_000: 7, "x" * 2_999: 50, "ÿ÷×À": 1, "a": 3}
    near = {w: set() for w in words}
    for a in words:
        for b in words:
            if len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1:
                near[a].add(b)
            elif len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a))):
                near[a].add(b)
                near[b].add(a)
    form = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}
    got = spelling.group_variants(spark.createDataFrame([*words.items()], "word string, n long").repartition(3))
    assert {tuple(r) for r in got.collect()} == expected
    assert any(form[w] in form for w in form)


def test_vocabulary_counts_runs_of_letters(spark):
    rows = [("Naïve NAïVE naïve9naïve", 1), ("ÀÉ Àé", 1), (None, 1), ("", 1), ("it's its", 1)] * 2
    docs = spark.createDataFrame(rows, "text string, n int")
    got = {tuple(r) for r in spelling.vocabulary(docs, min_chars=2, min_count=2).collect()}
    assert got == {("naïve", 8), ("ÀÉ", 2), ("Àé", 2), ("it", 2), ("its", 2)}


def test_empty_tables(spark, no_docs, odd_docs, items):
    benchmark, none = spark.createDataFrame(items, ITEM), spark.createDataFrame([], ITEM)
    assert leaks.find_leaks(no_docs, benchmark).count() == 0
    assert leaks.find_leaks(odd_docs, none).where("n_hit = 0").count() == len(made_up_rows())
    assert lexical.search(no_docs, benchmark).count() == lexical.search(odd_docs, none).count() == 0
    assert spelling.group_variants(spelling.vocabulary(no_docs)).count() == 0
