"""The operators applied to a folder of tables: each job takes ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet. Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import language, leaks, lexical, lines, neardup, packing, passages, tokens, topk, toxicity
from basketcast.llm.rollup import TokenLedger
from basketcast.sources.tables import new_location

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many went because an earlier document holds them, what is left."""
    kept = lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    docs = _table(spark, data_dir, "documents")
    pieces = tokens.pieces(docs, _tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(packing.stored(pieces), SEQUENCE_TOKENS)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text they decode to."""
    return tokens.round_trip(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = topk.whole_numbers(_table(spark, data_dir, "embeddings"))
    return topk.nearest(vectors, F.col("vec_id") % 50 == 0)


def _held_out(parts: int, part: int) -> F.Column:
    """True for the documents that a model must not learn from: a fixed share, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents that state theirs."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify(docs, language.dictionaries(docs.where(~_held_out(4, 2))))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by 4-word shingles, and whether it stays for its group."""
    found = neardup.near_duplicates(_table(spark, data_dir, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled documents."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs.where(~_held_out(3, 1)), _table(spark, data_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), model, "score")
    toxic = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", toxic.alias("predicted"))


def find_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals by source and language, from a new ledger that takes in all documents."""
    ledger = TokenLedger(spark, new_location(spark, "token_ledger"))
    ledger.apply(0, _table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), "word_bpe_49k")
    return ledger.totals()


def find_leaked_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in how many."""
    found = leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
