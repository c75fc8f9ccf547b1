"""Language identification by compression.

Each language has a Zstandard dictionary of raw text. A text is compressed with every dictionary,
and the language whose dictionary gives the smallest result wins: shared words and letter groups
become references into the dictionary. Long texts are compressed in blocks, so that each block is
measured against the dictionary rather than against the text's own beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DICTIONARY_CHARS = 96 * 1024
SAMPLE_DOCUMENTS = 200
BLOCK_BYTES = 4_096
MIN_MARGIN = 0.01
LEVEL = 6
WORD = re.compile(r"[^\W\d_]+")


def plain_words(text: str) -> str:
    """The words of ``text`` in lower case, without digits and marks, which tell no language."""
    return " ".join(word for word in WORD.findall(text.lower()) if word.isalpha() or any(map(str.isalpha, word)))


def dictionaries(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, size: int = DICTIONARY_CHARS) -> dict[str, bytes]:
    """A raw-content dictionary for each ``lang`` in ``labelled``, made of whole documents.

    Of those with at most ``size`` characters, in the order of a hash of ``doc_id``, it takes up to
    ``documents`` and none after ``size`` characters are reached: that bounds what reaches the driver.
    Rows with a null ``lang`` or ``text`` teach nothing; equal texts teach once.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang is not null").where(F.length("text") <= size)
    chosen = known.select("lang", "doc_id", F.length("text").alias("chars"), F.row_number().over(order).alias("place"))
    read = F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars")
    chosen = chosen.where(F.col("place") <= documents).withColumn("read", read).where(F.col("read") < size)
    sample = known.select("lang", "doc_id", "text").join(F.broadcast(chosen.select("lang", "doc_id")), ["lang", "doc_id"])
    texts = sample.toPandas().sort_values(["lang", "doc_id", "text"]).groupby("lang")["text"]
    return {str(lang): "\n".join(dict.fromkeys(map(plain_words, part))).encode() for lang, part in texts}


def identify(docs: DataFrame, learned: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` for every row of ``docs``.

    ``score`` (0 to 1) rises with the margin by which the best language beats the next one, as a
    share of the compressed size; ``accepted`` is false where the margin is under ``min_margin``.
    A text that is null or has no letter, or any text if nothing was learned, is ``und`` with score 0.
    Equal sizes go to the first language in alphabetical order. Every row stays, repeated ones too.
    """
    languages = sorted(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressors = []
        for lang in languages:
            held = zstandard.ZstdCompressionDict(learned[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(LEVEL, held, write_content_size=False, write_dict_id=False))
        for batch in batches:
            out = []
            for text in batch.column(1):
                data = plain_words(text.as_py() or "").encode()
                if not data or not languages:
                    out.append(("und", 0.0, False))
                    continue
                blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
                sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors])
                best, *others = np.sort(sizes)
                margin = 1 - best / others[0] if others else 1.0
                score = 1 - 0.5 * np.exp(-20 * margin)
                out.append((languages[int(sizes.argmin())], float(score), bool(margin >= min_margin)))
            columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "accepted"])

    types = [pa.string(), pa.float64(), pa.bool_()]
    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
