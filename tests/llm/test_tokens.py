"""Token ids, packing and token totals against the tokenizer libraries and plain sums."""

import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from basketcast.llm import packing, tokens
from basketcast.llm.rollup import TokenLedger
from tests.llm.conftest import made_up_rows

TEXTS = {r[0]: r[1] or "" for r in made_up_rows()}


def test_ids_and_decoded_texts_equal_the_library(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.ids, r.text) for r in tokens.decode(tokens.encode(odd_docs, path), path).collect()}
    assert got == {i: (ids := library.encode(text), library.decode(ids)) for i, text in TEXTS.items()}


def test_pieces_are_gapless_and_nearly_fill_their_sequences(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    packed = packing.pack(packing.stored(tokens.pieces(odd_docs, path, 512)), 512).collect()
    expected = set()
    for doc_id, text in TEXTS.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        parts = [(at, ids[at : at + 512]) for at in range(0, len(ids), 512)]
        expected |= {(doc_id, at // 512, at, len(part), zlib.crc32(part.tobytes())) for at, part in parts}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed} == expected
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512 and len(ends) <= -(-sum(ends.values()) // 512) + 1


def test_local_search_empties_a_sequence():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # three sequences of 10 hold them all
    spread = [[0], [1, 3], [2, 4], [5, 6]]
    better = packing.improve(spread, lengths, 10)
    assert sorted(i for bin_ in better for i in bin_) == list(range(7))
    assert all(lengths[bin_].sum() <= 10 for bin_ in better) and len(better) == 3


def test_any_two_pieces_of_a_long_sequence_can_be_exchanged():
    # Only 2 and 3, the shortest pieces of the first sequence, given for the 4 fill the other one.
    lengths = np.array([*range(20, 46, 2), 3, 2, 496, 4])
    better = packing.improve([list(range(15)), [15, 16]], lengths, 501)
    assert sorted(i for bin_ in better for i in bin_) == list(range(17))
    assert sorted(int(lengths[bin_].sum()) for bin_ in better) == [420, 501]


def test_totals_follow_inserts_revisions_and_deletes(spark, scratch, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = lambda *x: spark.createDataFrame(x, "doc_id long, text string, source string, lang string")
    ledger = TokenLedger(spark, scratch)
    assert ledger.totals().count() == 0
    first = rows((1, "a b c", "x", "en"), (2, "d e", "x", None), (3, None, "y", "en"), (None, "lost", "y", "en"))
    assert ledger.apply(0, first, path, "v1") and not ledger.apply(0, first, path, "v1")
    totals = lambda: {tuple(r) for r in ledger.totals().collect()}
    assert totals() == {("x", "en", "v1", 1, 3), ("x", None, "v1", 1, 2), ("y", "en", "v1", 1, 0)}
    assert ledger.apply(1, rows((1, "a b c d e", "y", "en")), path, "v2", deleted=spark.range(2, 3).toDF("doc_id"))
    assert totals() == {("y", "en", "v1", 1, 0), ("y", "en", "v2", 1, 5)}
    assert {r.doc_id for r in ledger.documents().collect()} == {1, 3}


def test_empty_tables(no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    assert tokens.encode(no_docs, path).count() == 0
    assert packing.pack(packing.stored(tokens.pieces(no_docs, path, 512)), 512).count() == 0
