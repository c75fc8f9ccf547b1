"""Token ids of whole texts, looked up word by word.

Both tokenizer families used here never build a token across certain white space, so a text's ids
are its words' ids in order. Each Python worker keeps a table of the distinct words it has met, segments a
new word once, and joins the ids back by position. The table is emptied when it takes about
``TABLE_BYTES``, so memory stays bounded whatever the vocabulary; words over ``LONG_WORD`` characters
are segmented each time instead of kept.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketcast.llm.memory import releasing

TABLE_BYTES = 80_000_000
LONG_WORD = 64

# Latin letters, then ASCII punctuation without the apostrophe that contractions hold.
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")

MARK = "▁"  # SentencePiece writes a space as this character


class WordTable(dict):
    """Word to ids, as little-endian unsigned 32-bit integers; segments a missing word on lookup."""

    held = 0

    def __missing__(self, word: str) -> bytes:
        ids = self.segment(word)
        return self.keep(word, struct.pack(f"<{len(ids)}I", *ids))

    def keep(self, word: str, ids: bytes) -> bytes:
        if len(word) <= LONG_WORD:
            self.held += 170 + len(word) + len(ids)  # the two objects and their place in the table
            if self.held > TABLE_BYTES:
                self.clear()
                self.held = 0
            self[word] = ids
        return ids

    def segment(self, word: str) -> list[int]:
        raise NotImplementedError

    def encode(self, text: str | None) -> bytes:
        raise NotImplementedError


class BpeWords(WordTable):
    """A byte-level ``tokenizers`` file that lower-cases, drops white space and never joins letters to punctuation.

    Words end at spaces and newlines. A plain word's ids are those of its lower-case letters and
    those of the punctuation after them, so its written variants are segmented once. That leaves out
    words that lower-casing makes longer, as it does with a dotted capital I.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        plain = LETTERS_THEN_MARKS.fullmatch(word)
        if plain and (plain[2] or plain[1] != plain[1].lower()) and len(plain[1]) == len(plain[1].lower()):
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
            return self.keep(word, ids)
        return super().__missing__(word)

    def segment(self, word: str) -> list[int]:
        plain = LETTERS_THEN_MARKS.fullmatch(word)
        if plain and not plain[2] and word == word.lower():  # nothing left to normalize or split
            if not word.isascii():
                word = self._bytes.pre_tokenize_str(word)[0][0]
            return [token.id for token in self._tokenizer.model.tokenize(word)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids if word else []

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


class MarkedWords(WordTable):
    """A SentencePiece model: a word is a run of white-space markers and the text up to the next run.

    Valid for models without text normalization in which no piece holds a marker after another
    character; the constructor checks both on the model itself.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.processor = SentencePieceProcessor(model_file=path)
        pieces = map(self.processor.id_to_piece, range(self.processor.vocab_size()))
        crossing = any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces)
        if crossing or self.processor.decode(self.processor.encode(" Ａ  ﬁ ")) != " Ａ  ﬁ ":
            raise ValueError(f"{path}: pieces cross white-space markers, or the model normalizes text")
        self._mark = self.processor.piece_to_id(MARK)

    def segment(self, word: str) -> list[int]:
        # The library itself puts one marker in front, so a word arrives without its first one.
        return self.processor.encode(word) if word else [self._mark]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        text = text.replace(MARK, " ")
        if "  " in text or text[0] == " ":
            words = [word[1:] for word in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return b"".join(map(self.__getitem__, words))


@functools.cache
def word_table(path: str) -> WordTable:
    """The word table for a tokenizer file: ``.model`` is SentencePiece, ``.json`` is ``tokenizers``.

    The tasks that one Python worker runs share it.
    """
    return MarkedWords(path) if path.endswith(".model") else BpeWords(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids array<int>)`` for every row of ``docs``; a null or empty text has no ids.

    ``tokenizer`` is a file path that every executor can read. Repeated rows and null ids are kept
    as they are; other columns are not read.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        for batch in batches:
            ids = [table.encode(text) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype("int32")
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``tokens``, the number of ids of each text, in place of ``text``.

    Null and empty texts have none; every row stays, repeated ones too.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        for batch in batches:
            counts = [len(table.encode(text)) // 4 for text in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("tokens", pa.array(counts, pa.int64()))

    docs = docs.drop("tokens")
    return docs.mapInArrow(run, T.StructType([*docs.drop("text").schema.fields, T.StructField("tokens", T.LongType())]))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, text)``: the SentencePiece library's text for each row's ids.

    Rows without ids have an empty text; every row stays, repeated ones too.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = word_table(tokenizer).processor
        for batch in batches:
            texts = [processor.decode(row.tolist()) if len(row) else "" for row in batch.column(1).to_numpy(False)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: checksums of each text's SentencePiece ids,
    written as decimals with commas between, and of the text that they decode to.

    Both steps happen in one task, so neither ids nor texts leave it. A null or empty text has no ids and
    decodes to an empty one; every row stays, repeated ones too.
    """
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = np.frombuffer(table.encode(text.as_py()), dtype="<u4").tolist()
                decoded = table.processor.decode(ids) if ids else ""
                rows.append((len(ids), digest(",".join(map(str, ids))), digest(decoded)))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    types = [pa.int64(), pa.string(), pa.string()]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Each document's ids and a closing ``end_id``, cut into pieces of at most ``size`` ids.

    Returns ``(doc_id, piece, start, length, ids_crc32)`` and, with ``keep_ids``, the ids. Only a
    document longer than ``size`` is cut, every piece but its last being full. A null or empty text
    is one piece holding ``end_id`` alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = table.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, dtype="<i4")) if keep_ids else row)
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=False)]
            yield pa.record_batch(columns, names[: len(columns)])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)
