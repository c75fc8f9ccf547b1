"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two words are alike by the letter triples they share in order, gaps allowed and each triple weighted
by ``DECAY`` to the power of its span, so an insult with letters inserted or stretched stays close to
itself. Triples that span more than ``SPAN`` letters weigh little and are left out. The machine works on
the kernel's values at a few hundred landmark words (Nyström). Since the kernel is an inner product over
triples, the trained machine folds into one weight per triple, and scoring a word costs no more than
reading its triples.

Labels mark documents while insults sit in single sentences. Training therefore picks, in every toxic
document, the sentence whose worst word scores highest, learns from those against the worst sentences
of clean documents, and repeats with the new scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.memory import releasing

DECAY = 0.7
SPAN = 8
LANDMARKS = 300
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARS = 12_000_000
TABLE_WORDS = 250_000
CHUNK_WORDS = 20_000
CHUNK_TEXTS = 200
THRESHOLD = 0.7

OTHERS = 10  # codes that the letters outside a to z share
LETTERS = 27 + OTHERS  # 1 to 26 are a to z, then the others, 0 what no triple may use
LOOKALIKES = str.maketrans("013457@$", "oieastas")
SENTENCE = re.compile(r"[.!?\n]+\s")
SPACED = re.compile(r"(?: \w){3,}(?= )")
STEPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def words_of(text: str) -> list[str]:
    """Lower-case words; three or more letters written one by one, as in ``a b c``, are one word."""
    return SPACED.sub(lambda m: " " + m[0].replace(" ", ""), f" {text.lower()} ").split()


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all words in a row, each followed by SPAN zeros, and where the words begin."""
    kept = ["".join(filter(str.isalpha, word.translate(LOOKALIKES))) for word in words]
    codes = np.frombuffer(("\0" * SPAN).join([*kept, ""]).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    codes = np.where((codes >= 97) & (codes <= 122), codes - 96, np.where(codes == 0, 0, 27 + codes % OTHERS))
    return codes, np.cumsum([0, *(len(word) + SPAN for word in kept)])[:-1]


def _norms(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes))
    for a, b in STEPS:
        total[:-b] += (codes[:-b] * codes[a : len(codes) - b + a] * codes[b:] > 0) * DECAY ** (2 * b)
    return np.sqrt(np.add.reduceat(total, starts)) + 1e-3


def triples(words: list[str]) -> np.ndarray:
    """A row per word with the weight of each letter triple in it, scaled by the word's own size."""
    codes, starts = _letters(words)
    owner = np.repeat(np.arange(len(words)), np.diff([*starts, len(codes)]))
    out = np.zeros((len(words), LETTERS**3), dtype=np.float32)
    for a, b in STEPS:
        first, second, third = codes[:-b], codes[a : len(codes) - b + a], codes[b:]
        at = np.flatnonzero(first * second * third)
        triple = (first[at] * LETTERS + second[at]) * LETTERS + third[at]
        np.add.at(out.reshape(-1), owner[at] * LETTERS**3 + triple, np.float32(DECAY**b))
    out /= _norms(codes, starts)[:, None].astype(np.float32)
    return out


@dataclass
class Model:
    """``weights`` per letter triple; ``slopes`` and ``shift`` turn a document's evidence into a score."""

    weights: np.ndarray
    bias: float = 0.0
    slopes: tuple[float, ...] = (0.0, 0.0, 0.0)
    shift: float = -10.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Distance of each word from the separating plane; positive is toxic."""
        parts = [self._some_scores(words[at : at + CHUNK_WORDS]) for at in range(0, len(words), CHUNK_WORDS)]
        return np.concatenate(parts) if parts else np.empty(0)

    def _some_scores(self, words: list[str]) -> np.ndarray:
        codes, starts = _letters(words)
        total = np.zeros(len(codes))
        for a, b in STEPS:
            at = (codes[:-b] * LETTERS + codes[a : len(codes) - b + a]) * LETTERS + codes[b:]
            whole = codes[:-b] * codes[a : len(codes) - b + a] * codes[b:] > 0
            total[:-b] += self.weights[at] * whole * DECAY**b
        return np.add.reduceat(total, starts) / _norms(codes, starts) + self.bias

    def probability(self, documents: list[np.ndarray]) -> np.ndarray:
        """The chance that each document, given by its words' scores, is toxic."""
        return _logistic(np.array([evidence(words) for words in documents]).reshape(-1, 3) @ self.slopes + self.shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def evidence(scores: np.ndarray) -> tuple[float, float, float]:
    """Of a document's words: the worst score, the second worst, and how dense toxic words are."""
    if not len(scores):
        return -1.0, -1.0, -4.0
    top = np.partition(scores, -2)[-2:] if len(scores) > 1 else np.array([-1.0, scores[0]])
    dense = np.log((np.count_nonzero(scores > 0) + 0.2) / (len(scores) + 10))
    return float(np.clip(top[1], -1, 1)), float(np.clip(top[0], -1, 1)), float(max(dense, -8.0))


def _fit_plane(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps; the last column of ``x`` is 1."""
    loss = lambda p: weight @ np.maximum(0, 1 - y * (x @ p)) ** 2 + ridge * p @ p
    plane = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ plane) < 1
        held = x[inside] * weight[inside, None]
        step = np.linalg.solve(held.T @ x[inside] + ridge * np.eye(x.shape[1]), held.T @ y[inside]) - plane
        size = 1.0
        while size > 1e-4 and loss(plane + size * step) > loss(plane):
            size /= 2
        if size <= 1e-4 or np.abs(step).max() < 1e-6:
            break
        plane = plane + size * step
    return plane


def _fit_scores(x: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Logistic slopes and shift from documents' evidence to their labels."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([0.1] * (len(w) - 1) + [1e-4])
    for _ in range(50):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
        w += np.clip(step, -2, 2)
    return tuple(w[:-1].tolist()), float(w[-1])


def learn(texts: list[str], toxic: list[int], landmarks: int = LANDMARKS, rounds: int = 4) -> Model:
    """A model from labelled texts; without both labels present, one that finds nothing toxic."""
    label = np.asarray(toxic)
    if not len(label) or label.min() == label.max():
        return Model(np.zeros(LETTERS**3), bias=-1.0)
    place: dict[str, int] = {}
    number = lambda part: np.array([place.setdefault(word, len(place)) for word in part], dtype=np.int32)
    ids = [[number(part) for part in map(words_of, SENTENCE.split(text)) if part] for text in texts]
    vocabulary = list(place)
    in_clean, in_toxic = np.zeros((2, len(vocabulary)))
    for parts, y in zip(ids, label, strict=True):
        if parts:
            (in_toxic if y else in_clean)[np.unique(np.concatenate(parts))] += 1
    # How much likelier a toxic document holds the word, at the lower end of two standard errors,
    # against four times as likely.
    odds = np.log((in_toxic + 0.5) / (in_clean + 0.5)) - np.log((label == 1).sum() / (label == 0).sum())
    score = odds - 2 * np.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5)) - np.log(4)
    telling = score > 0
    marked = np.argsort(-score, kind="stable")[: landmarks // 3]
    common = np.argsort(-in_clean, kind="stable")[: landmarks // 3]
    spread = np.random.default_rng(0).permutation(len(vocabulary))[: landmarks // 3]
    chosen = triples([vocabulary[i] for i in dict.fromkeys([*marked, *common, *spread])])
    used = np.flatnonzero(chosen.any(axis=0))  # triples outside the landmarks add nothing to the kernel
    chosen = chosen[:, used]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    kept = values > 1e-4
    half = vectors[:, kept] / np.sqrt(values[kept])  # kernel values at the landmarks to coordinates
    kernel: dict[int, np.ndarray] = {}
    for _ in range(rounds):
        examples: Counter = Counter()
        for parts, y in zip(ids, label, strict=True):
            worst = sorted((int(part[np.argmax(score[part])]) for part in parts), key=lambda i: -score[i])
            if y:
                worst = worst[:1] + [i for i in worst[1:] if telling[i]]
            examples.update((i, int(y)) for i in (worst if y else worst[:3]))
        words, y = np.array(list(examples)).T
        new = [i for i in dict.fromkeys(words.tolist()) if i not in kernel]
        for part in (new[k : k + 100] for k in range(0, len(new), 25)):
            kernel.update(zip(part, triples([vocabulary[i] for i in part])[:, used] @ chosen.T, strict=True))
        x = np.column_stack([np.array([kernel[i] for i in words]) @ half, np.ones(len(words))])
        plane = _fit_plane(x, np.where(y == 1, 1.0, -1.0), np.sqrt(np.array(list(examples.values()), dtype=float)))
        weights = np.zeros(LETTERS**3)
        weights[used] = (half @ plane[:-1]) @ chosen
        model = Model(weights, float(plane[-1]))
        score = model.word_scores(vocabulary)
    found = [evidence(score[np.concatenate(parts)] if parts else np.empty(0)) for parts in ids]
    model.slopes, model.shift = _fit_scores(np.array(found), label)
    return model


def train(
    docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARS
) -> Model:
    """A model from ``docs`` joined with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Per label it reads whole documents in the order of a hash of ``doc_id``, at most ``documents``
    and none after ``characters`` characters are reached: that bounds what the learning task holds. Rows
    with a null text or label teach nothing.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = F.xxhash64("doc_id")
    chosen = docs.where("text is not null").select("doc_id", F.length("text").alias("size")).join(marked, "doc_id")
    # Of a label with many documents only those with low hashes are ranked: four times as many as are wanted.
    for toxic, count in chosen.groupBy("toxic").count().collect():
        if count > 4 * documents:
            chosen = chosen.where((F.col("toxic") != toxic) | (drawn < int(4 * documents / count * 2**64) - 2**63))
    order = Window.partitionBy("toxic").orderBy(drawn, "doc_id")
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    read = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    chosen = chosen.withColumn("read", read).where(F.col("read") < characters).select("doc_id", "toxic")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")

    @releasing
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["doc_id", "text", "toxic"]), *batches]).sort_values(["doc_id", "text"])
        model = learn(rows["text"].tolist(), rows["toxic"].astype(int).tolist())
        yield pd.DataFrame([asdict(model)])

    # The sample is bounded, so one task can learn from it; only the model reaches the driver.
    schema = "weights array<double>, bias double, slopes array<double>, shift double"
    fitted = sample.repartition(1).mapInPandas(fit, schema).first()
    if fitted is None:
        return learn([], [])
    return Model(np.array(fitted.weights), fitted.bias, tuple(fitted.slopes), fitted.shift)


def score(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each whole text is toxic, in ``column`` (replaced
    if present). Null and empty texts get the score of a text without any toxic word."""

    @releasing
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table: dict[str, float] = {}
        for batch in texts:
            found = []
            for at in range(0, len(batch), CHUNK_TEXTS):
                documents = [words_of(text) if text else [] for text in batch.iloc[at : at + CHUNK_TEXTS]]
                if len(table) > TABLE_WORDS:
                    table.clear()
                if new := list(set().union(*documents).difference(table)):
                    table.update(zip(new, model.word_scores(new).tolist(), strict=True))
                scores = [np.fromiter(map(table.__getitem__, words), float, len(words)) for words in documents]
                found.append(model.probability(scores))
            yield pd.Series(np.concatenate(found) if found else np.empty(0))

    return docs.withColumn(column, F.pandas_udf(run, "double")("text"))
