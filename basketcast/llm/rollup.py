"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger is a folder of committed batches. Each batch holds, per document, the signed difference it
makes: a new document adds its tokens, a deleted one takes its recorded tokens away, and a revised
one does both. Totals are sums, so each batch adds only a few rows to them and no document is counted
again. A batch is committed by its number: applying it a second time changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.tokens import count_tokens

KEYS = ["source", "lang", "tokenizer"]
DOCUMENT = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
TOTAL = "source string, lang string, tokenizer string, documents long, tokens long"


class TokenLedger:
    """Token totals below the folder ``path``, which all executors share; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path.rstrip("/")

    def _committed(self, table: str) -> dict[str, str]:
        """Folder of ``table`` by batch. A batch counts once its totals, written last, are complete."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        pattern = hadoop.Path(f"{self._path}/batch-*/try-*/totals/_SUCCESS")
        found = pattern.getFileSystem(self._spark._jsc.hadoopConfiguration()).globStatus(pattern)
        tries = sorted(str(status.getPath().getParent().getParent()) for status in found or [])
        first: dict[str, str] = {}
        for folder in tries:
            first.setdefault(folder.split("/")[-2].removeprefix("batch-"), f"{folder}/{table}")
        return first

    def _read(self, table: str, schema: str) -> DataFrame:
        folders = list(self._committed(table).values())
        return self._spark.read.schema(schema).parquet(*folders) if folders else self._spark.createDataFrame([], schema)

    def totals(self) -> DataFrame:
        """``(source, lang, tokenizer, documents, tokens)`` over all committed batches; nulls are groups."""
        sums = self._read("totals", TOTAL).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")

    def documents(self) -> DataFrame:
        """What is on record for each document."""
        sums = self._read("documents", DOCUMENT).groupBy("doc_id", *KEYS)
        sums = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")

    def apply(self, batch: int, written: DataFrame, tokenizer: str, version: str, deleted: DataFrame | None = None) -> bool:
        """Commit batch number ``batch``; False if it was committed before.

        ``written`` holds new and revised documents (``doc_id``, ``text``, ``source``, ``lang``),
        ``deleted`` the ``doc_id`` of those that go; ids not on record are ignored. ``tokenizer`` is
        a file path and ``version`` its name in the totals. A null text has no tokens. Rows without a
        ``doc_id`` are left out; of rows that repeat one, that with the most tokens counts.
        """
        if str(batch) in self._committed("totals"):
            return False
        counted = count_tokens(written.where("doc_id is not null").select("doc_id", "source", "lang", "text"), tokenizer)
        best = counted.groupBy("doc_id").agg(F.max(F.struct("tokens", "source", "lang")).alias("best"))
        new = best.select(
            "doc_id", "best.source", "best.lang", F.lit(version).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "best.tokens"
        )
        out = f"{self._path}/batch-{batch}/try-{uuid.uuid4().hex}"
        new.write.parquet(f"{out}/new")
        new = self._spark.read.schema(DOCUMENT).parquet(f"{out}/new")
        touched = new.select("doc_id") if deleted is None else new.select("doc_id").union(deleted.select("doc_id"))
        old = self.documents().join(touched.distinct(), "doc_id", "left_semi")
        old = old.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})
        new.unionByName(old).write.parquet(f"{out}/documents")
        changes = self._spark.read.schema(DOCUMENT).parquet(f"{out}/documents")
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.coalesce(1).write.parquet(f"{out}/totals")
        return True
