"""Fingerprints, vector search and the two text models."""

import numpy as np
from pyspark.sql import functions as F

from basketcast.llm import fingerprint, language, topk, toxicity
from tests.llm.conftest import made_up_rows, words


def test_fingerprints_find_every_long_enough_shared_passage(odd_docs):
    got = {r.doc_id: r for r in fingerprint.winnow(odd_docs, "text", "marks", "at").collect()}
    for doc_id, text, *_ in made_up_rows():
        row, count = got[doc_id], len(words(text))
        assert len(row.marks) == len(row["at"]) and sorted(row["at"]) == row["at"]
        assert bool(row.marks) == bool(count)
        runs = max(count - fingerprint.WORDS + 1, 1)
        gaps = np.diff([-1, *row["at"], runs]) if count else []
        assert all(gap <= fingerprint.WINDOW for gap in gaps) or runs < fingerprint.WINDOW
    assert got[6].marks == got[7].marks == got[9].marks
    assert set(got[10].marks) & set(got[11].marks) & set(got[12].marks)
    assert got[18]["at"][-1] == 600 - fingerprint.WORDS  # equal hashes: the rightmost of each window


def test_nearest_vectors_equal_a_full_scan(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-3, 4, 20) / 8).tolist()) for i in range(300)]  # few values, so many ties
    rows += [(300, None), (350, [None] * 20), (400, [float("nan")] * 20), (450, [float("inf")] * 20), (500, [])]
    vectors = topk.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {tuple(r) for r in topk.nearest(vectors, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(np.array([r[1] for r in rows[:300]]) * 256).astype(int)
    expected = set()
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != query][:5]
        expected |= {(query, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)}
    assert got == expected


def test_copies_of_the_queries_never_pass_through_the_driver(spark):
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array("id", F.col("id") * 70_000).alias("values"))
    found = topk.nearest(vectors, F.col("vec_id") % 50 == 0)
    assert found.count() == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_packed_numbers_come_back():
    for top in (3, -(2**15), 2**15, 2**31, 2**62):
        values = np.array([[0, top], [-1, 1]])
        assert (topk.unpacked(topk.packed(values), 2, 2) == values).all()


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    found = language.identify(docs.where(held_out), language.dictionaries(docs.where(~held_out)))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    rows = {r.doc_id: r for r in language.identify(odd_docs, language.dictionaries(odd_docs)).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3, 5)] == ["und", "und", "und", "en"]
    assert {r.lang_pred for r in language.identify(odd_docs, language.dictionaries(no_docs)).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.col("doc_id") % 3 == 1
    model = toxicity.train(docs.where(~held_out), labels)
    rows = toxicity.score(docs.where(held_out), model).join(labels, "doc_id").select("toxicity", "toxic").toPandas()
    found = rows.toxicity >= toxicity.THRESHOLD
    assert found[rows.toxic == 1].mean() > 0.8 and found[rows.toxic == 0].mean() < 0.01
    plain, stretched = model.word_scores(["idiot", "id-ioot"])  # an insult in the table, and a disguise of it
    assert plain > 0 and stretched > 0 > model.word_scores(["water"])[0]


def test_toxicity_is_learned_from_whole_documents(spark):
    # Texts and the insult are made up for this test; the insult comes after 7,000 characters.
    calm = "the boat lies in the harbour. " * 240
    rows = [(i, calm + ("you are a blorptag. " if i % 2 else "you are a sailor. "), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.drop("text"))
    assert toxicity.score(docs, model).where("(toxicity > 0.5) != (toxic = 1)").count() == 0


def test_words_in_other_scripts_are_told_apart():
    for one, other in (("глупец", "погода"), ("βλάκας", "θάλασσ")):
        a, b = toxicity.triples([one, other])
        assert a @ b < 0.5 < a @ a


def test_toxicity_without_labels_finds_nothing(odd_docs):
    model = toxicity.train(odd_docs, odd_docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert toxicity.score(odd_docs, model).where("toxicity > 0.1 or toxicity is null").count() == 0
