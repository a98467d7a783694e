"""Toxicity by a string-kernel support vector machine, trained on labelled texts.

Two words are alike if they share subsequences of three letters, where every
letter that a subsequence skips lowers its weight, and the start of a word
counts as a letter. So an insult is found with characters put between its
letters, with other endings, and inside longer words.

A text is compared with landmark words (Nyström features): those that tell
toxic from clean training texts best, no two of them much alike. Its feature
for a landmark adds up how far each of its words is alike beyond
``LIKE``, so thousands of harmless words add nothing, and many mild insults
count as much as a few plain ones. The machine learns from these features of
whole labelled texts.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, labelled_texts, read_table, settled
from .near_dedup import shingle_set

SAMPLE_ROWS = 12_000
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
LANDMARKS, CANDIDATES = 64, 1000
APART = 0.7  # landmarks are less alike than this
LIKE = 0.6
MOST = 6.0  # a landmark's feature stops growing here
DECAY, SPAN, WIDTH = 0.6, 5, 24
CACHE = 400_000

# Letters of the Latin script without their accents as 1 to 26, the start of a word as 27; all else is a gap.
START = "\0"
_CODES = {c: ord(base) - 96 for c in range(0x250)
          if "a" <= (base := unicodedata.normalize("NFD", chr(c).lower())[0]) <= "z"} | {ord(START): 27}
LETTERS = 28
_STEPS = [(i, i + j) for i in range(1, SPAN) for j in range(1, SPAN - i)]

_AROUND = string.punctuation + string.digits + "«»„“”‘’…–—¡¿"
_SPACED = re.compile(r"(?<!\S)(?:[^\W\d_] ){2,}[^\W\d_](?!\S)")


def text_words(text: str) -> set[str]:
    """Distinct lower-case words without signs around them; letters spaced apart also count as a word."""
    text = text.lower()
    words = {w.strip(_AROUND) for w in set(text.split())}
    words.update(run.replace(" ", "") for run in _SPACED.findall(text))
    return words - {""}


def subsequences(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Per gap pattern: its span, and for all words and places the number of the subsequence (0: none).

    Words are cut to ``WIDTH`` letters; see ``pieces`` for longer ones.
    """
    codes = np.zeros((len(words), WIDTH + SPAN), np.int32)
    for k, word in enumerate(words):
        row = [_CODES.get(ord(c), 0) for c in word[:WIDTH]]
        codes[k, :len(row)] = row
    for second, third in _STEPS:
        a, b, c = codes[:, :WIDTH], codes[:, second:second + WIDTH], codes[:, third:third + WIDTH]
        yield third + 1, np.where((a > 0) & (b > 0) & (c > 0), (a * LETTERS + b) * LETTERS + c, 0)


def pieces(word: str) -> list[str]:
    """A word with its start marked; a long one as overlapping pieces, so that every insult is whole in one of them."""
    word = START + word
    return [word[i:i + WIDTH] for i in range(0, max(1, len(word) - WIDTH // 2), WIDTH // 2)]


def embed(words: list[str]) -> np.ndarray:
    """Subsequence weights of the words' first pieces, scaled to length 1."""
    out = np.zeros((len(words), LETTERS ** 3), np.float32)
    rows = np.arange(len(words))[:, None]
    for span, numbers in subsequences([pieces(w)[0] for w in words]):
        np.add.at(out, (np.broadcast_to(rows, numbers.shape), numbers), DECAY ** span)
    out[:, 0] = 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def likeness(parts: list[str], columns: np.ndarray) -> np.ndarray:
    """Kernel values of word pieces with landmarks, given as one column of subsequence weights each."""
    total, size = np.zeros((len(parts), columns.shape[1]), np.float32), np.full(len(parts), 1e-9, np.float32)
    for span, numbers in subsequences(parts):
        rows, places = np.nonzero(numbers)
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        if len(first):
            total[rows[first]] += np.add.reduceat(columns[numbers[rows, places]], first, axis=0) * DECAY ** span
        size += (numbers > 0).sum(axis=1) * DECAY ** (2 * span)
    return total / np.sqrt(size)[:, None]


class Landmarks(dict):
    """What words add to the features of a text (None: nothing); keeps the words it has seen."""

    def __init__(self, words: list[str]):
        self.columns = np.ascontiguousarray(embed(words).T)
        self.highest = self.columns.max(axis=1, keepdims=True, initial=0)

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        for i in range(0, len(new), 2048):
            block = new[i:i + 2048]
            self.update(dict.fromkeys(block))
            parts = [(word, p) for word in block for p in pieces(word)]
            # No landmark is more alike than the highest weights of all landmarks together.
            near = np.flatnonzero(likeness([p for _, p in parts], self.highest)[:, 0] > LIKE)
            parts = [parts[k] for k in near]
            values = (likeness([p for _, p in parts], self.columns) - LIKE).clip(0) / (1 - LIKE)
            for k in np.flatnonzero(values.any(axis=1)):
                word = parts[k][0]
                self[word] = values[k] if self[word] is None else np.maximum(self[word], values[k])

    def features(self, texts: list[str]) -> np.ndarray:
        """One row per text: a value per landmark, and the number of distinct words on a log scale."""
        out = np.zeros((len(texts), self.columns.shape[1] + 1))
        for start in range(0, len(texts), 256):
            words = [text_words(t) for t in texts[start:start + 256]]
            if len(self) > CACHE:
                self.clear()
            self.learn(set().union(*words))
            for k, found in enumerate(words, start):
                hits = [v for w in found if (v := self[w]) is not None]
                if hits:
                    out[k, :-1] = np.minimum(np.sum(hits, axis=0), MOST) / MOST
                out[k, -1] = np.log1p(len(found)) / 8
        return out


def _texts_to_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text, and a mark that near copies mostly share."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        marks = [int(s[0] >> np.uint64(1)) if len(s := shingle_set(t)) else 0 for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(marks, pa.int64()),
                                          pa.array([sorted(text_words(t)) for t in texts], pa.list_(pa.string()))],
                                         names=["label", "mark", "words"])


def fit_machine(x: np.ndarray, y: np.ndarray, rounds: int = 40, cost: float = 30.0) -> np.ndarray:
    """Weights and bias of a linear support vector machine, by dual coordinate ascent.

    ``y`` is 1 or -1; both classes weigh the same in total.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    most = cost * np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    square, alpha, w = (x * x).sum(axis=1), np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(5)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] + (1 - y[i] * (x[i] @ w)) / square[i], 0.0), most[i])
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w


def choose_landmarks(labelled: DataFrame, toxic: int, clean: int) -> list[str]:
    """The words that tell toxic texts best, by how many they are in and how rare they are in clean ones.

    ``toxic`` and ``clean`` are the numbers of texts of each class.
    """
    words = (labelled.select("label", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    odds = F.log(((F.col("toxic") + 0.1) / toxic) / ((F.col("clean") + 1) / clean))
    best = [r["word"] for r in words.where((F.col("toxic") > 0) & (odds > 0))
            .orderBy(F.desc(F.col("toxic") * odds), "word").limit(CANDIDATES).collect()]
    vectors, chosen = embed(best), []
    nearest = np.where(vectors.any(axis=1), 0.0, 1.0)
    while len(chosen) < LANDMARKS and (nearest < APART).any():
        k = int(np.argmax(nearest < APART))
        chosen.append(best[k])
        nearest = np.maximum(nearest, vectors @ vectors[k])
        nearest[k] = 1.0
    return chosen


def _features(landmarks: list[str]):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Landmarks(landmarks)
        for batch in batches:
            rows = known.features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))],
                                             names=["label", "features"])
    return compare


def _score_texts(landmarks: list[str], weights: np.ndarray, offset: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Landmarks(landmarks)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            margin = (known.features(texts) @ weights if landmarks else np.zeros(len(texts))) + offset
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-margin.clip(-30, 30))))],
                                             names=["doc_id", "score"])
    return score


def fit_toxicity(labelled: DataFrame) -> tuple[list[str], np.ndarray, float]:
    """Landmark words, and the weights and offset that turn features into log odds.

    ``labelled`` has ``text`` and ``label``. If a class is missing, every
    text gets the other one; without labels every text is clean.
    """
    labelled = settled(labelled.select("label", "text"))
    sizes = dict(labelled.groupBy("label").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return [], np.zeros(0), 6.0 if sizes.get(1) else -6.0
    distinct = settled(labelled.mapInArrow(_texts_to_words, "label int, mark long, words array<string>")
                       .dropDuplicates(["label", "mark"]))
    counts = dict(distinct.groupBy("label").count().collect())
    landmarks = choose_landmarks(distinct, counts[1], counts[0])
    if not landmarks:
        return [], np.zeros(0), float(np.log(sizes[1] / sizes[0]))
    seen = labelled.mapInArrow(_features(landmarks), "label int, features array<double>").collect()
    x, label = np.array([r["features"] for r in seen]), np.array([r["label"] for r in seen])
    w = fit_machine(x, 2.0 * label - 1)
    slope, offset = calibrate(x @ w[:-1] + w[-1], label)
    return landmarks, w[:-1] * slope, float(w[-1] * slope + offset)


def calibrate(score: np.ndarray, label: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and offset of a logistic curve through scores and labels (Newton steps, lightly damped)."""
    centre, scale = score.mean(), score.std() + 1e-9
    x = np.stack([(score - centre) / scale, np.ones(len(score))], axis=1)
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (label - p) - 0.05 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / scale), float(w[1] - w[0] * centre / scale)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: ``held_out`` (its label is never learned from), ``score`` and ``predicted``.

    At most about ``SAMPLE_ROWS`` labelled texts train the model; every whole text
    is scored. Null and empty texts get the score of a text without words.
    Repeated rows are scored each, rows with a null id too (never held out),
    and an empty table gives an empty result.
    """
    learn = labels.where(fold("doc_id", FOLDS) != HELD_OUT)
    landmarks, weights, offset = fit_toxicity(labelled_texts(docs, learn, "toxic", SAMPLE_ROWS))
    rows = docs.select(F.col(id_col).alias("doc_id"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(_score_texts(landmarks, weights, offset), f"doc_id {kind}, score double")
    return scored.select(F.col("doc_id").alias(id_col),
                         F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
