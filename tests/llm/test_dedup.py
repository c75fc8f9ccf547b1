"""Line, near-duplicate and passage de-duplication against brute force."""

import tracemalloc

import numpy as np
import pandas as pd

from basketcast.llm import lines, neardup, passages
from tests.llm.conftest import LETTERS, made_up_rows, words

BLANK = " \t\n\x0b\x0c\r"


def test_line_index_finds_its_keys_and_no_others():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 2**63, (2, 20_000), dtype=np.uint64)
    index = lines.LineIndex(high[:9_000], low[:9_000], np.arange(9_000), np.arange(9_000) * 2)
    slots = index.find(high, low)
    assert sorted(slots[:9_000]) == list(range(9_000)) and (slots[9_000:] == -1).all()
    assert (index.keepers[slots[:9_000]] == np.arange(9_000) * 2).all()


def test_repeated_lines_stay_in_the_first_document_only(odd_docs, monkeypatch):
    rows = [(r[0], r[1] or "") for r in made_up_rows()]
    key = lambda line: line.strip(BLANK).translate(LETTERS)
    holders = {}
    for doc_id, text in rows:
        for line in text.split("\n") if doc_id else []:
            holders.setdefault(key(line), set()).add(doc_id)
    expected = set()
    for doc_id, text in rows:
        every = text.split("\n")
        gone = [bool(doc_id) and len(key(x)) >= 10 and min(holders[key(x)]) < doc_id for x in every]
        expected.add((doc_id, "\n".join(x for x, g in zip(every, gone) if not g), len(every), sum(gone)))
    for common_from in (1_000, 2):  # answered by the shards, or by the index that every task holds
        monkeypatch.setattr(lines, "MIN_COMMON", common_from)
        got = lines.drop_repeated_lines(odd_docs)
        assert got.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
        assert {tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()} == expected


def test_near_duplicate_groups_match_all_pairs(odd_docs):
    sets = {}
    for doc_id, text, *_ in made_up_rows():
        if doc_id:
            w = words(text)
            sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(odd_docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_buckets_are_cut_without_losing_groups(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BUCKET_ROWS", 7)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join([*base[:k * 9], f"edit{k}", *base[k * 9 + 1 :]]) for k in range(30)]
    docs = spark.createDataFrame([(k + 5, text) for k, text in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in neardup.near_duplicates(docs).collect()} == {5}


def test_many_near_copies_are_linked_in_little_memory():
    rng = np.random.default_rng(5)
    places = np.tile(rng.integers(0, 256, neardup.BANDS * neardup.ROWS, dtype=np.uint8), (2_500, 1))
    places[np.arange(2_500), rng.integers(0, places.shape[1], 2_500)] += 1
    rows = pd.DataFrame({"signature": [x.tobytes() for x in places], "group": np.arange(2_500)})
    rows["shingles"] = [np.array([*range(50), 100 + i]) for i in range(2_500)]
    for similarity in (None, 0.8):
        tracemalloc.start()
        left, right = neardup.linked_rows(rows, np.array([0]), neardup.least_matches(0.8), similarity)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(left) == 2_499 and set(left) | set(right) == set(range(2_500))
        assert peak < 150e6  # all 3.1 million pairs at once take over 400 MB


def test_shared_passages_match_all_windows(odd_docs):
    first, expected = {}, set()
    for doc_id, text, *_ in made_up_rows():
        w = words(text) if doc_id else []
        windows = [tuple(w[i : i + 50]) for i in range(len(w) - 49)]
        covered = {j for i, x in enumerate(windows) if first.get(x, doc_id) < doc_id for j in range(i, i + 50)}
        for start in sorted(j for j in covered if j - 1 not in covered):
            end = next(j for j in range(start, len(w) + 1) if j not in covered)
            expected.add((doc_id, start, end - start))
        for x in windows:
            first.setdefault(x, doc_id)
    found = passages.repeated_passages(odd_docs)
    assert {(r.doc_id, r.start, r.words) for r in found.collect()} == expected and expected
    cut = {r.doc_id: words(r.text) for r in passages.cut_passages(odd_docs, found).collect()}
    for doc_id, text, *_ in made_up_rows():
        gone = {j for i, start, n in expected if i == doc_id for j in range(start, start + n)}
        assert cut[doc_id] == [w for j, w in enumerate(words(text)) if j not in gone]


def test_empty_tables(no_docs):
    assert lines.drop_repeated_lines(no_docs).count() == 0
    assert neardup.near_duplicates(no_docs).count() == 0
    assert passages.repeated_passages(no_docs).count() == 0
