"""Aligning the tokens of two tokenizers over the same text.

One vocabulary is byte-level BPE (the ``tokenizers`` library), the other BPE
pieces with byte fallback (``sentencepiece``). Both libraries report which
part of the text a token stands for. These spans are the coarse cuts: a span
as long as the token's own bytes gives its end. Tokens that cut a character
apart have no such span, as both libraries count whole characters; their ends
follow from the decoded bytes.

Neither vocabulary joins a space with what stands before it, or a letter with
closing punctuation after it. So texts are cut there, and every different part
is tokenised and aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, settled

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Rows of the table of pair counts that may be sent to every task (16 bytes each); larger ones are shuffled.
SENT_PAIRS = 1_000_000
_WIDE_GAP = re.compile(r" (?:\s|\Z)")
_SPACE = re.compile(r"(?<=\S) (?=\S)")
_CLOSING = re.compile(r"(?<=[^\W\d_¹²³])(?=[.,;:!?)])")
_COLUMNS = ("row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<int>")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def token_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end: at the end of their span if it is as long as the token, else so many bytes after the last such end."""
    clean, total = ends - begins == sizes, np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(clean, np.arange(len(sizes)), -1))
    return np.where(last < 0, total, ends[last] + total - total[last])


def spread(starts: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all values of the chosen lists, one list after another, and the lists' lengths."""
    sizes = starts[lists + 1] - starts[lists]
    return np.repeat(starts[lists] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


def starts_of(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)


class Parts(NamedTuple):
    """Aligned parts of texts."""

    groups: list[str | None]  # ids of both tokenizers by group; None if they don't spell the part
    counts: np.ndarray  # tokens of the first, tokens of the second, groups
    links: np.ndarray  # of all parts, one after another: first id times the second vocabulary's size plus second id
    sizes: np.ndarray  # links of each part


class Aligner:
    """Aligns texts with two vocabulary files."""

    PARTS, DOCS = 16384, 512  # worked on at a time

    def __init__(self, byte_bpe: str, piece_bpe: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        letters, known = byte_letters(), self.a.get_vocab(False)
        self.space = next(letter for letter, byte in letters.items() if byte == 0x20)
        self.n_b = self.b.get_piece_size()
        self.a_bytes = [b""] * (1 + max(known.values()))
        for token, k in known.items():
            self.a_bytes[k] = bytes(map(letters.__getitem__, token))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k in range(self.n_b) for p in [self.b.id_to_piece(k)]]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        numbered = lambda n, mark: np.array([f"{k}{mark}" for k in range(n)], object)
        self.a_marks = [numbered(len(self.a_bytes), mark) for mark in ",|"]  # inside a group, at its end
        self.b_marks = [numbered(self.n_b, mark) for mark in ",;"]

    def _spans(self, parts: list[str]) -> Iterator[tuple[list[list[int]], list[list[tuple[int, int]]], np.ndarray]]:
        """Of each tokenizer: ids and character spans by part, and what to add to the spans."""
        plain = [p.isascii() and p[0] == " " and p[1:].isalpha() for p in parts]  # one word, which needs no cutting first
        others = iter(self.a.encode_batch([p for p, x in zip(parts, plain) if not x], add_special_tokens=False))
        ids, spans = [], []
        for part, is_plain in zip(parts, plain):
            if is_plain:
                tokens = self.a.model.tokenize(self.space + part[1:])
                ids.append([t.id for t in tokens])
                spans.append([t.offsets for t in tokens])
            else:
                found = next(others)
                ids.append(found.ids)
                spans.append(found.offsets)
        yield ids, spans, np.where(plain, -1, 0)  # the letter for a space counts as two

        # This tokenizer puts a space before every text. A part without one follows a
        # letter, which is added for it and taken away again.
        added = [p[0] != " " for p in parts]
        found = self.b.encode(["x" + p if x else p[1:] for p, x in zip(parts, added)], return_type="offset_mapping", num_threads=1)
        yield ([f["ids"][x:] for f, x in zip(found, added)], [f["offsets"][x:] for f, x in zip(found, added)],
               np.where(added, -1, 1))

    def _aligned(self, parts: list[str]) -> Parts:
        text = "".join(parts)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_at = starts_of(1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000))
        first = starts_of([len(p) for p in parts])[:-1]
        sides = []
        for (ids, spans, shift), tokens, sizes in zip(self._spans(parts), (self.a_bytes, self.b_bytes), (self.a_sizes, self.b_sizes)):
            part = np.repeat(np.arange(len(parts)), [len(x) for x in ids])
            ids = list(chain.from_iterable(ids))
            if b"".join(map(tokens.__getitem__, ids)) != text.encode():
                break
            ids = np.array(ids, np.int64)
            places = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * len(ids)).reshape(-1, 2)
            begins, ends = byte_at[np.maximum(places + (first + shift)[part, None], 0)].T
            sides.append((ids, part, token_ends(begins, ends, sizes[ids])))
        else:
            return self._matched(len(parts), *sides)
        if len(parts) == 1:
            return Parts([None], np.zeros((1, 3), np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64))
        halves = self._aligned(parts[:len(parts) // 2]), self._aligned(parts[len(parts) // 2:])
        return Parts(halves[0].groups + halves[1].groups, *(np.concatenate(x) for x in list(zip(*halves))[1:]))

    def _matched(self, n: int, one: tuple, two: tuple) -> Parts:
        (a, a_part, a_ends), (b, b_part, b_ends) = one, two
        every = np.sort(np.concatenate([a_ends, b_ends]))
        again = every[1:] == every[:-1]
        both, every = every[1:][again], every[np.append(~again, True)]  # a new link begins after each end of any token
        i, j = np.searchsorted(a_ends, every), np.searchsorted(b_ends, every)
        marked, keys, last = [], [], []
        for side, (ids, ends, marks) in enumerate(((a, a_ends, self.a_marks), (b, b_ends, self.b_marks))):
            group = np.searchsorted(both, ends)
            last.append(both[group] == ends)
            marked.append(np.where(last[side], marks[1][ids], marks[0][ids]))
            keys.append(2 * group + side)
        texts = np.concatenate(marked)[np.argsort(np.concatenate(keys), kind="stable")].tolist()
        count = lambda part: np.bincount(part, minlength=n)
        counts = np.stack([count(a_part), count(b_part), count(a_part[last[0]])], axis=1)
        at = starts_of(counts[:, 0] + counts[:, 1]).tolist()
        return Parts(["".join(texts[x:y]) for x, y in zip(at, at[1:])], counts, a[i] * self.n_b + b[j], count(a_part[i]))

    def align(self, texts: list[str | None]) -> Iterator[list[pa.Array]]:
        """Per text: tokens of both kinds, groups, links, hash of the groups, linked pairs and how often each is linked."""
        words = [((_SPACE.split(t) if t[0] == " " or _WIDE_GAP.search(t) else t.split(" ")) if t else []) for t in texts]
        doc_starts = starts_of([len(w) for w in words])
        found = pa.array(chain.from_iterable(words), pa.string(), size=int(doc_starts[-1])).dictionary_encode()
        del words
        cut = [_CLOSING.split(f" {w}") for w in found.dictionary.to_pylist()]
        numbers: dict[str, int] = {}
        word_parts = np.array([numbers.setdefault(p, len(numbers)) for parts in cut for p in parts], np.int64)
        word_starts = starts_of([len(parts) for parts in cut])
        names = list(numbers)
        del cut, numbers
        slices = [self._aligned(names[k:k + self.PARTS]) for k in range(0, len(names), self.PARTS)] or [self._nothing()]
        groups = pa.array(chain.from_iterable(s.groups for s in slices), pa.large_string())
        counts, links, sizes = (np.concatenate(x) for x in list(zip(*slices))[1:])
        link_starts, every = starts_of(sizes), self.n_b * len(self.a_bytes)

        for first in range(0, len(texts), self.DOCS):
            begin = doc_starts[first:first + self.DOCS + 1]
            places, own = spread(word_starts, found.indices.to_numpy()[begin[0]:begin[-1]])
            own, parts = starts_of(own)[begin - begin[0]], word_parts[places]
            joined = pc.binary_join(pa.LargeListArray.from_arrays(own, groups.take(pa.array(parts))), pa.scalar("", pa.large_string())).to_pylist()
            n = len(joined)
            doc = np.repeat(np.arange(n), np.diff(own))
            spelt = np.array([bool(x) for x in joined])[doc]
            doc, parts = doc[spelt], parts[spelt]
            places, per_part = spread(link_starts, parts)
            linked, times = np.unique(np.repeat(doc, per_part) * every + links[places], return_counts=True)
            offsets = pa.array(np.searchsorted(linked, np.arange(n + 1) * every), pa.int32())
            total = lambda values: pa.array(np.bincount(doc, values, n).astype(np.int64))
            yield [*(total(counts[parts, k]) for k in range(3)), total(per_part),
                   pa.array([hashlib.sha256(x[:-1].encode()).hexdigest() if x else "" for x in joined], pa.string()),
                   pa.ListArray.from_arrays(offsets, pa.array(linked % every)),
                   pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))]

    def _nothing(self) -> Parts:
        none = np.zeros(0, np.int64)
        return Parts([], none.reshape(0, 3), none, none)


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, piece_bpe: str) -> Aligner:
    """The aligner of this Python worker, which serves one task after another."""
    return Aligner(byte_bpe, piece_bpe)


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: how the tokens of two tokenizers line up, and how usual that is in the corpus.

    ``byte_bpe`` and ``piece_bpe`` are the vocabulary files' paths on every
    machine. Tokens are cut into groups where both tokenizers have an end; two
    tokens are linked if they share bytes. The count of a linked pair is the
    number of documents with it: ``count_sum`` adds it up over the links, and
    ``n_best`` counts the links that no other partner of the first token beats.
    Null and empty texts, and those that a tokenizer doesn't spell exactly, have
    no tokens and only zeros. Repeated rows and null ids count like any other.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_bpe, piece_bpe)
        names = [c.split()[0] for c in _COLUMNS.split(", ")]
        for batch in batches:
            at = 0
            for columns in own.align(batch.column("text").to_pylist()):
                some = batch.select(["row", "id"]).slice(at, len(columns[0]))
                yield pa.RecordBatch.from_arrays([*some.columns, *columns], names=names)
                at += some.num_rows

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).alias("text"))
    found = settled(rows.mapInArrow(aligned, _COLUMNS))
    second = sentence_pieces(piece_bpe)
    pairs = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    pairs = settled(pairs.withColumn("token", F.expr(f"pair div {second}")))
    most = pairs.groupBy("token").agg(F.max("docs").alias("most"))
    rated = pairs.join(most, "token").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    if pairs.count() <= SENT_PAIRS:
        rated = F.broadcast(rated)
    sums = (found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(rated, "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("times") * F.col("docs")).alias("count_sum")))
    return found.drop("pairs", "times").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def sentence_pieces(piece_bpe: str) -> int:
    """The number of pieces in a vocabulary file."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=piece_bpe).get_piece_size()


def align_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, root, "documents"), os.path.join(folder, BYTE_BPE), os.path.join(folder, PIECE_BPE))
