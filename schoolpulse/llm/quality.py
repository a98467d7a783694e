"""Text quality by attention over passages (multiple-instance learning).

A label says whether a text is good, not which part decides it. So every
passage of a text is encoded, a gated attention network weighs the passages,
and the weighted sum of their codes is what gets scored. All weights are
learned together from the labels of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, labelled_texts, read_table

SAMPLE_ROWS = 8000
FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.5
PASSAGE_WORDS = 48
LEARNED_PASSAGES = 400  # of one text; longer ones teach by evenly spread passages
CODE, GATE = 16, 8
EPOCHS, BATCH, STEP = 30, 64, 0.01

# Kinds of bytes: small letters, capitals, digits, spaces, beyond ASCII, and single signs.
_SIGNS = ".,!?*#&%$|+=-/:;'\"()<>{}[]@_"
_KIND = np.full(256, 5, np.uint8)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[9, 10, 13, 32]], _KIND[128:] = 0, 1, 2, 3, 4
for _place, _sign in enumerate(_SIGNS[:12]):
    _KIND[ord(_sign)] = 6 + _place
KINDS = 6 + 12
FEATURES = KINDS + 5


def passage_features(text: str | None) -> np.ndarray:
    """One row of features per passage; a text without words is one passage of zeros."""
    words = (text or "").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    out = np.empty((-(-len(words) // PASSAGE_WORDS), FEATURES), np.float32)
    for k in range(len(out)):
        part = words[k * PASSAGE_WORDS:(k + 1) * PASSAGE_WORDS]
        raw = " ".join(part).encode("utf-8", "surrogatepass")
        out[k, :KINDS] = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=KINDS) / len(raw)
        out[k, KINDS:] = (len(set(part)) / len(part), sum(a == b for a, b in zip(part, part[1:])) / len(part),
                          min(len(raw) / len(part), 40) / 10, len(part) / PASSAGE_WORDS, len(out) == 1)
    return out


class AttentionScorer:
    """Passage encoder, gated attention and a logistic output, in plain arrays."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 3):
        draw = np.random.default_rng(seed)
        shapes = {"code": (FEATURES, CODE), "code_0": (CODE,), "look": (CODE, GATE), "gate": (CODE, GATE),
                  "attend": (GATE,), "out": (CODE,), "out_0": (1,)}
        self.w = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) if not k.endswith("_0") else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.scale = mean, scale

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of texts whose passages are the rows of ``x`` from each of ``starts`` on."""
        w, sizes = self.w, np.diff(np.append(starts, len(x)))
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        code = np.tanh(x @ w["code"] + w["code_0"])
        look, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        force = (look * gate) @ w["attend"]
        force = np.exp(force - np.repeat(np.maximum.reduceat(force, starts), sizes))
        share = force / np.repeat(np.add.reduceat(force, starts), sizes)
        whole = np.add.reduceat(share[:, None] * code, starts)
        score = 1 / (1 + np.exp(-np.clip(whole @ w["out"] + w["out_0"], -30, 30)))
        return {"x": x, "sizes": sizes, "code": code, "look": look, "gate": gate, "share": share, "whole": whole, "score": score}

    def gradients(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted cross-entropy."""
        w, f = self.w, self.forward(x, starts)
        error = (f["score"] - label) * weight / len(label)
        up = np.repeat(error, f["sizes"])[:, None] * w["out"]
        pull = (up * f["code"]).sum(axis=1)
        mean_pull = np.repeat(np.add.reduceat(f["share"] * pull, starts), f["sizes"])
        force = (f["share"] * (pull - mean_pull))[:, None] * w["attend"]
        look = force * f["gate"] * (1 - f["look"] ** 2)
        gate = force * f["look"] * f["gate"] * (1 - f["gate"])
        code = (f["share"][:, None] * up + look @ w["look"].T + gate @ w["gate"].T) * (1 - f["code"] ** 2)
        attend = (f["share"] * (pull - mean_pull)) @ (f["look"] * f["gate"])
        return {"code": f["x"].T @ code, "code_0": code.sum(axis=0), "look": f["code"].T @ look, "gate": f["code"].T @ gate,
                "attend": attend, "out": f["whole"].T @ error, "out_0": np.array([error.sum()])}


def fit_quality(bags: list[np.ndarray], label: np.ndarray) -> AttentionScorer:
    """Train on passage features and labels of texts (Adam, a fixed number of epochs)."""
    rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    model = AttentionScorer(rows.mean(axis=0), rows.std(axis=0) + 0.02)
    draw = np.random.default_rng(4)
    first = {k: np.zeros_like(v) for k, v in model.w.items()}
    second = {k: np.zeros_like(v) for k, v in model.w.items()}
    step = 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(bags))
        for i in range(0, len(order), BATCH):
            chosen = [bags[k] for k in order[i:i + BATCH]]
            starts = np.cumsum([0, *map(len, chosen[:-1])])
            step += 1
            found = model.gradients(np.concatenate(chosen), starts, label[order[i:i + BATCH]], np.ones(len(chosen)))
            for k, g in found.items():
                g = g + 1e-4 * model.w[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                rate = STEP * (1 - epoch / EPOCHS)
                model.w[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = []
        for text in batch.column("text").to_pylist():
            bag = passage_features(text)
            if len(bag) > LEARNED_PASSAGES:
                bag = bag[np.linspace(0, len(bag) - 1, LEARNED_PASSAGES).astype(int)]
            bags.append(bag.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(bags, pa.binary())], names=["label", "bag"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``held_out`` (its label is never learned from), ``score`` and ``predicted``.

    At most about ``SAMPLE_ROWS`` labelled texts train the model; every whole text
    is scored. Null and empty texts are scored as a text without words.
    """
    learn = labels.where(fold("doc_id", FOLDS) != HELD_OUT)
    known = (labelled_texts(docs, learn, "quality", SAMPLE_ROWS).select("doc_id", "label", "text")
             .mapInArrow(_features, "label int, bag binary").orderBy(F.xxhash64("bag")).collect())
    model = fit_quality([np.frombuffer(r["bag"], np.float32).reshape(-1, FEATURES) for r in known],
                        np.array([r["label"] for r in known], float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [passage_features(t) for t in batch.column("text").to_pylist()]
            starts = np.cumsum([0, *map(len, bags[:-1])])
            scores = model.forward(np.concatenate(bags), starts)["score"] if bags else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double").select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
