import os

import pytest

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    """Words by ASCII white space, with A-Z lower-cased."""
    return [w.decode() for w in (text or "").translate(LETTERS).encode().split()]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def _story(seed: int, n: int) -> str:
    """Made-up words, different for each seed."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 100_003}" for i in range(n))


def made_up_rows() -> list[tuple]:
    """Invented documents with nulls, empty and long texts, copies, near copies and shared passages."""
    shared, base = _story(900, 70), _story(901, 200)
    near = base.split()
    near[100] = "changed"
    rows = [
        (1, None), (2, ""), (3, " \t\n "), (4, "Ünïcode  ｗide text ▁ mark\n\n"), (5, "one"),
        (6, base), (7, base), (8, " ".join(near)), (9, base.upper().replace("W", "w")),
        (10, _story(1, 30) + " " + shared + " " + _story(2, 30)),
        (11, _story(3, 45) + "\n" + shared + " " + _story(4, 9)),
        (12, shared + " " + _story(5, 20)), (13, _story(6, 49)), (14, _story(6, 49) + " end"),
        (15, "A common closing line\n" + _story(7, 20) + "\nshort\nshort"),
        (16, _story(8, 12) + "\n a COMMON closing line \nshort"),
        (17, "a common closing line"), (18, "same same " * 300), (19, _story(9, 30_000)),
        (20, "<|endoftext|> it's İstanbul ΑΣ naïve, don't!? 12a\x1cb"), (None, _story(10, 20)),
    ]
    return [(i, text, "en" if i else None, 7, "clash") for i, text in rows]


COLUMNS = "doc_id long, text string, lang string, tokens int, high string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The invented documents; two extra columns share names with columns the operators use."""
    return spark.createDataFrame(made_up_rows(), COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
