"""Texts, ids and column names that once gave wrong results, and empty tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from basketcast.llm import fingerprint, language, lines, neardup, packing, passages, tokens, toxicity
from basketcast.llm.rollup import TokenLedger
from tests.llm.conftest import made_up_rows


def test_words_that_grow_in_lower_case_have_the_library_s_ids(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    table, library = tokens.BpeWords(path), Tokenizer.from_file(path)
    for text in ("TAKSİ!", "TAKSİ", "taksi̇!", "İ", "Ünİ, x", "TAKSI!"):
        assert np.frombuffer(table.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_full_word_table_starts_again(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokens, "TABLE_BYTES", 2_000)
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    table, library = tokens.MarkedWords(path), SentencePieceProcessor(model_file=path)
    text = " ".join(f"word{i}" for i in range(200))
    assert np.frombuffer(table.encode(text), "<u4").tolist() == library.encode(text) and len(table) < 20


def test_round_trip_sums_equal_those_of_ids_and_texts(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    apart = tokens.decode(tokens.encode(odd_docs, path), path)
    apart = apart.select("doc_id", F.size("ids").cast("long"), F.sha2(ids, 256), F.sha2("text", 256))
    assert {tuple(r) for r in tokens.round_trip(odd_docs, path).collect()} == {tuple(r) for r in apart.collect()}


def test_near_misses_are_no_shared_passages(spark):
    # 49 common words and a different one at either end, in many documents.
    common = " ".join(f"w{i}" for i in range(49))
    rows = [(i, f"{common} end{i}" if i % 2 else f"start{i} {common}") for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, f"{common} end1")], "doc_id long, text string")
    assert [tuple(r) for r in passages.repeated_passages(docs).collect()] == [(900, 0, 50, 1)]


def test_texts_without_letters_or_with_late_words(spark):
    late = "12 34 56. " * 600
    rows = [(i, late + "the cat sat on the mat " * 9, "en") for i in range(5)] + [(9, late + "der hund liegt im garten " * 9, "de")]
    learned = language.dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "½"), (2, "² 3"), (None, "the cat sat"), (2**60 + 1, "der hund liegt")]
    found = language.identify(spark.createDataFrame(asked, "doc_id long, text string").coalesce(1), learned)
    assert [(r.doc_id, r.lang_pred) for r in found.collect()] == [(1, "und"), (2, "und"), (None, "en"), (2**60 + 1, "de")]


def test_ids_stay_whole_beside_missing_ones(spark):
    rows = [(None, 0, 3), (2**60 + 1, 0, 4), (2**60 + 1, 1, 8)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long").coalesce(1), 8, group=10)
    assert sorted((r.piece, r.length, r.doc_id) for r in packed.collect()) == [(0, 3, None), (0, 4, 2**60 + 1), (1, 8, 2**60 + 1)]


def test_columns_may_bear_internal_names(odd_docs):
    names = ["of_document", "dropped_keys", "line_keys", "cut_spans", "_hashes", "_runs", "_placed"]
    docs = odd_docs.select("*", *(F.lit(i).alias(name) for i, name in enumerate(names)))
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"] and kept.where("line_keys = 2").count() == len(made_up_rows())
    assert passages.cut_passages(docs, passages.repeated_passages(docs)).where("cut_spans = 3").count() == len(made_up_rows())
    assert fingerprint.winnow(docs, "text", "marks", "at").columns == [*docs.columns, "at", "marks"]


def test_near_duplicates_among_some_documents(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(i, text) for i in range(4)], "doc_id long, text string")
    found = neardup.near_duplicates(docs, among=docs.where("doc_id in (1, 3)"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(1, 1), (3, 1)}


def test_folded_weights_equal_the_plain_kernel():
    def features(word):
        held = {}
        for i in range(len(word)):
            for j in range(i + 1, len(word)):
                for k in range(j + 1, min(len(word), i + toxicity.SPAN)):
                    triple = word[i] + word[j] + word[k]
                    held[triple] = held.get(triple, 0) + toxicity.DECAY ** (k - i)
        return held

    words = ["idiot", "idiiot", "harbour", "banana", "abc"]
    plain = [[sum(a[t] * b.get(t, 0) for t in a) for b in map(features, words)] for a in map(features, words)]
    rows = toxicity.triples(words)
    # The library scales every word by its own size.
    kernel = rows @ rows.T
    size = np.sqrt(np.diag(plain) / np.diag(kernel))
    assert np.allclose(plain, kernel * np.outer(size, size), atol=1e-4)
    weights = rows.T @ np.array([1.0, -0.5, 0.2, 0.1, 0.3])
    assert np.allclose(toxicity.Model(weights, 0.25).word_scores(words), rows @ weights + 0.25, atol=1e-5)


def test_more_empty_tables(spark, no_docs, tokenizer_dir, scratch):
    model = toxicity.Model(np.zeros(toxicity.LETTERS**3))
    assert toxicity.score(no_docs, model).count() == 0
    assert fingerprint.winnow(no_docs, "text", "marks", "at").count() == 0
    assert tokens.round_trip(no_docs, f"{tokenizer_dir}/piece_bpe_32k.model").count() == 0
    ledger = TokenLedger(spark, scratch)
    none = no_docs.select("doc_id", "text", F.lit("x").alias("source"), "lang")
    assert ledger.apply(0, none, f"{tokenizer_dir}/word_bpe_49k.json", "v1") and ledger.totals().count() == 0


@pytest.fixture()
def folder(spark, scratch):
    """Made-up tables: documents with a near copy that differs in one line, and labels."""
    story = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(20)]
    other = "\n".join(" ".join(f"v{i}x{j}" for j in range(12)) for i in range(3))
    near = "\n".join([*story[:9], "only this line was edited in the copy", *story[10:]])
    rows = [(1, "\n".join(story)), (2, near), (3, other), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    for path in (scratch, f"{scratch}/none"):
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return scratch
