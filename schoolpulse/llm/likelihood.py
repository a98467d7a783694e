"""Scoring documents by masked pseudo-likelihood.

A small network sees the words around a gap, three on each side, and gives a
probability to every word that could fill it. A document's score is the sum of
the log probabilities of all its words, each predicted from both sides.

Every word of the corpus is counted. The network predicts the most common words
themselves and any other word's class, the words with the same last letters.
Within its class a word is as likely as its share of the class's occurrences.

Texts are dealt to chunks. A chunk lists its distinct words once and stores its
texts as places in that list, so counts are joined by chunk and word, not by
document and word. Documents are then stored as one byte per word, which
training and scoring read, and the sum of their words' shares.

Every word of every document is a gap to learn from in one of the rounds. Each
partition trains its own copy of the network on its documents; the copies are
averaged, and the next round starts from the average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from .common import read_table, settled

COMMON, CLASSES = 127, 128
EDGE = COMMON + CLASSES  # stands for what lies beyond the ends of a text
SIDE = 3
HIDDEN = 16
ROUNDS, BATCH, STEP = 3, 512, 0.004
CHUNK_WORDS, SLICE_DOCS = 1 << 22, 256
_OFFSETS = [*range(SIDE), *range(SIDE + 1, 2 * SIDE + 1)]
_SHAPES = {"around": (2 * SIDE, EDGE + 1, HIDDEN), "hidden_0": (HIDDEN,), "out": (HIDDEN, EDGE), "out_0": (EDGE,)}


def words_of(text: str | None) -> list[str]:
    return text.lower().split() if text else []


class WordList(dict):
    """Numbers words in the order in which they first come up."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


def number_words(docs: DataFrame) -> DataFrame:
    """Texts as places in the word list of their chunk.

    A row is either a document (``doc_id``, ``n_words`` and compressed ``places``)
    or the list of a chunk (``words`` and how many ``times`` each occurs).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: pa.Array, n: list, places: list, listed: list, times: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(ids), pa.int64()), ids, pa.array(n, pa.int64()), pa.array(places, pa.binary()),
                 pa.array(listed, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64()))],
                names=["chunk", "doc_id", "n_words", "places", "words", "times"])

        chunk, words, seen = TaskContext.get().partitionId() << 32, WordList(), []
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_DOCS):
                part = batch.slice(start, SLICE_DOCS)
                texts = [np.array([words[w] for w in words_of(t)], np.uint32) for t in part.column("text").to_pylist()]
                none = [None] * len(texts)
                yield rows(part.column("doc_id"), [len(t) for t in texts],
                           [pa.compress(t.tobytes(), "zstd", asbytes=True) for t in texts], none, none)
                seen += texts
                if sum(map(len, seen)) >= CHUNK_WORDS:
                    yield rows(pa.nulls(1, part.column("doc_id").type), [None], [None], [list(words)],
                               [np.bincount(np.concatenate(seen))])
                    chunk, words, seen = chunk + 1, WordList(), []
        if words:
            yield rows(pa.nulls(1, part.column("doc_id").type), [None], [None], [list(words)],
                       [np.bincount(np.concatenate(seen))])

    return docs.select("doc_id", "text").mapInArrow(
        number, f"chunk long, doc_id {kind}, n_words long, places binary, words array<string>, times array<long>")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``codes``, a byte per word, and ``inside``, the summed log shares of its words in their classes."""
    numbered = settled(number_words(docs))
    listed = numbered.where("words IS NOT NULL").select(
        "chunk", F.posexplode(F.arrays_zip("words", "times")).alias("place", "entry")).select(
        "chunk", "place", F.col("entry.words").alias("word"), F.col("entry.times").alias("times"))
    counts = settled(listed.groupBy("word").agg(F.sum("times").alias("n")))
    common = [(r["word"], k) for k, r in enumerate(counts.orderBy(F.desc("n"), "word").limit(COMMON).collect())]
    ending = COMMON + F.crc32(F.encode(F.right("word", F.lit(2)), "UTF-8")) % CLASSES
    coded = (counts.join(F.broadcast(docs.sparkSession.createDataFrame(common, "word string, own int")), "word", "left")
             .select("word", "n", F.coalesce("own", ending).cast("int").alias("code")))
    totals = coded.groupBy("code").agg(F.sum("n").alias("total"))
    shares = coded.join(F.broadcast(totals), "code").select("word", "code", F.log(F.col("n") / F.col("total")).alias("share"))

    def encode(texts: pa.Table, words: pa.Table) -> pa.Table:
        order = np.argsort(words.column("place").to_numpy())
        code = words.column("code").to_numpy()[order].astype(np.uint8)
        share = words.column("share").to_numpy()[order]
        codes, inside = [], []
        for n, packed in zip(texts.column("n_words").to_pylist(), texts.column("places").to_pylist()):
            places = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint32)
            codes.append(code[places].tobytes())
            inside.append(float(share[places].sum()))
        return pa.table({"doc_id": texts.column("doc_id"), "codes": pa.array(codes, pa.binary()),
                         "inside": pa.array(inside, pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = numbered.where("words IS NULL").select("chunk", "doc_id", "n_words", "places")
    words = listed.join(shares, "word").select(F.col("chunk").alias("of_chunk"), "place", "code", "share")
    return (texts.groupBy("chunk").cogroup(words.groupBy("of_chunk"))
            .applyInArrow(encode, f"doc_id {kind}, codes binary, inside double"))


def windows(codes: np.ndarray) -> np.ndarray:
    """For every word of a text, the numbers of the words around it."""
    padded = np.concatenate([np.full(SIDE, EDGE, np.uint8), codes, np.full(SIDE, EDGE, np.uint8)])
    return np.stack([padded[o:o + len(codes)] for o in _OFFSETS], axis=1)


class GapNetwork:
    """Predicts the word in a gap from the words around it."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        draw = np.random.default_rng(6)
        self.w = weights or {k: (draw.normal(0, 0.1, s) if not k.endswith("_0") else np.zeros(s)).astype(np.float32)
                             for k, s in _SHAPES.items()}

    def to_bytes(self) -> bytes:
        return b"".join(self.w[k].astype(np.float32).tobytes() for k in _SHAPES)

    @classmethod
    def from_array(cls, values: np.ndarray) -> GapNetwork:
        ends = np.cumsum([int(np.prod(s)) for s in _SHAPES.values()])
        return cls({k: p.reshape(s).astype(np.float32) for (k, s), p in zip(_SHAPES.items(), np.split(values, ends[:-1]))})

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        total = self.w["around"][0][around[:, 0]] + self.w["hidden_0"]
        for k in range(1, 2 * SIDE):
            total += self.w["around"][k][around[:, k]]
        return np.tanh(total, out=total)

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Of each word in its gap, normalised over everything that could stand there."""
        force = self._hidden(around) @ self.w["out"]
        force += self.w["out_0"]
        own = force[np.arange(len(words)), words]
        return own - np.log(np.exp(force, out=force).sum(axis=1))

    def gradients(self, around: np.ndarray, words: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log probability."""
        hidden = self._hidden(around)
        error = np.exp(hidden @ self.w["out"] + self.w["out_0"])
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(words)), words] -= 1
        error /= len(words)
        back = (error @ self.w["out"].T) * (1 - hidden ** 2)
        rows = around + np.arange(2 * SIDE) * (EDGE + 1)
        cells = rows[:, :, None] * HIDDEN + np.arange(HIDDEN)
        table = np.bincount(cells.ravel(), np.repeat(back[:, None], 2 * SIDE, axis=1).ravel(), self.w["around"].size)
        return {"around": table.reshape(self.w["around"].shape).astype(np.float32), "hidden_0": back.sum(axis=0), "out": hidden.T @ error, "out_0": error.sum(axis=0)}


class Trainer:
    """Adam steps on one copy of the network."""

    def __init__(self, network: GapNetwork):
        self.network, self.steps = network, 0
        self.first = {k: np.zeros_like(v) for k, v in network.w.items()}
        self.second = {k: np.zeros_like(v) for k, v in network.w.items()}

    def learn(self, around: np.ndarray, words: np.ndarray) -> None:
        self.steps += 1
        for k, g in self.network.gradients(around, words).items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.01 * (g * g - self.second[k])
            rate = STEP * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
            np.clip(self.network.w[k] - rate * self.first[k] / (np.sqrt(self.second[k]) + 1e-7), -20, 20,
                    out=self.network.w[k])


def _averaged(copies: list[tuple[int, bytes]]) -> tuple[int, np.ndarray]:
    total = max(1, sum(n for n, _ in copies))
    return total, sum(np.frombuffer(b, np.float32).astype(np.float64) * (n / total) for n, b in copies)


def gaps_of(turn: int) -> slice:
    """The gaps of a text that a round learns from; together the rounds take each gap once."""
    return slice(turn, None, ROUNDS)


def train(coded: DataFrame) -> GapNetwork:
    """Train on all gaps of all documents, a part of every text in each round."""
    network = GapNetwork()
    for turn in range(ROUNDS):
        start = network.to_bytes()

        def learn(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            trainer, seen, around, words, ready = None, 0, [], [], 0
            trainer = Trainer(GapNetwork.from_array(np.frombuffer(start, np.float32)))
            for batch in batches:
                for codes in batch.column("codes").to_pylist():
                    codes = np.frombuffer(codes, np.uint8)
                    around.append(windows(codes)[gaps_of(turn)])
                    words.append(codes[gaps_of(turn)])
                    seen, ready = seen + len(codes), ready + len(words[-1])
                    if ready >= 8 * BATCH:
                        x, y = np.concatenate(around), np.concatenate(words)
                        for i in range(8):  # gaps of one text go to different steps
                            trainer.learn(x[i::8], y[i::8])
                        around, words, ready = [], [], 0
            if ready:
                trainer.learn(np.concatenate(around), np.concatenate(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([seen], pa.int64()),
                 pa.array([trainer.network.to_bytes()], pa.binary())], names=["part", "n", "copy"])

        def merge(table: pa.Table) -> pa.Table:
            n, mean = _averaged([(r["n"], r["copy"]) for r in table.to_pylist()])
            return pa.table({"n": pa.array([n], pa.int64()), "copy": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

        copies = coded.select("codes").mapInArrow(learn, "part long, n long, copy binary").where("n > 0")
        merged = copies.groupBy(F.col("part") % 32).applyInArrow(merge, "n long, copy binary").orderBy("n", "copy").collect()
        if merged:
            network = GapNetwork.from_array(_averaged([(r["n"], r["copy"]) for r in merged])[1])
    return network


def score_likelihood(docs: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``log_likelihood`` (natural logarithm, summed) and its mean per word.

    Words are split at white space, in lower case. Texts without words, null ones
    included, have a likelihood of 0 and a null mean.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = settled(encode_documents(docs))
    network = train(coded)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(c, np.uint8) for c in batch.column("codes").to_pylist()]
            sums = []
            for codes, total in zip(texts, batch.column("inside").to_pylist()):
                around = windows(codes)
                for i in range(0, len(codes), 2048):
                    total += float(network.log_probabilities(around[i:i + 2048], codes[i:i + 2048]).sum(dtype=np.float64))
                sums.append(total)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(c) for c in texts], pa.int64()),
                                              pa.array(sums, pa.float64())], names=["doc_id", "n_words", "log_likelihood"])

    return (coded.mapInArrow(score, f"doc_id {kind}, n_words long, log_likelihood double")
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def score_likelihood_job(spark: SparkSession, root: str) -> DataFrame:
    return score_likelihood(read_table(spark, root, "documents"))
