"""Packing tokenised documents into training sequences of a fixed length.

Every partition keeps a few sequences open. A document fills whole sequences
first; what is left goes to the open sequence that it fits best. If it fits
none, the fullest one is topped up with its beginning and closed, so no closed
sequence has padding. What partitions leave open is merged by the same rule,
sixteen partitions at a time, until one group is left; its last sequences are
cut at powers of two, which need no padding either.

Token ids are those of the byte-level BPE vocabulary file. No token spans the
gap between a word and a following space, so words are encoded once and
looked up from then on.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from .common import read_table, settled

SEQUENCE = 1024
OPEN = 8
END_ID = 0
MERGED = 16
ENCODED = 128  # documents whose texts and token ids a task holds at a time
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"  # its id follows those of the vocabulary
# How byte-level BPE cuts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDE_GAP = re.compile(r" \s|\s ")
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long, part long, open boolean, ids binary")
_ARROW = pa.schema([(c.split()[0], {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[c.split()[1]])
                    for c in _PIECES.split(", ")])


class WordEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit values; keeps words it has seen."""

    LIMIT, LONGEST = 400_000, 48

    def __init__(self, vocabulary: str, specials: bool = False):
        import tiktoken

        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={SPECIAL: len(ranks)} if specials else {})
        self._specials = specials

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word)
        if len(word) <= self.LONGEST:
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        if self._specials and SPECIAL in text:
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if _WIDE_GAP.search(text):
            return self.whole(text)
        if len(self) > self.LIMIT:
            self.clear()
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


class Packer:
    """Places pieces of documents into sequences; a few stay open at a time."""

    def __init__(self, size: int, most_open: int, first_id: int):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.open: list[list] = []  # free places, sequence id, pieces
        self.closed: list[tuple] = []

    def _new(self) -> list:
        self.next_id += 1
        return [self.size, self.next_id - 1, []]

    def add(self, doc_id, start: int, doc_tokens: int, ids: bytes) -> None:
        at, end = 0, len(ids) // 4
        while at < end:
            left = end - at
            if left >= self.size:
                target = self._new()
            else:
                fits = [w for w in self.open if w[0] >= left]
                if fits or len(self.open) >= self.most_open:
                    target = min(fits or self.open, key=lambda w: w[0])
                else:
                    target = self._new()
                    self.open.append(target)
            taken = min(left, target[0])
            target[2].append((doc_id, start + at, taken, doc_tokens, self.size - target[0], ids[4 * at:4 * (at + taken)]))
            target[0] -= taken
            at += taken
            if not target[0]:
                self.closed.append(target)
                if any(w is target for w in self.open):
                    self.open = [w for w in self.open if w is not target]

    def rows(self, sequences: list, part: int, still_open: bool, keep_ids: bool) -> pa.RecordBatch:
        out = [(doc, start, n, zlib.crc32(ids), total, seq, offset, part, still_open,
                ids if still_open or keep_ids else None)
               for _, seq, pieces in sequences for doc, start, n, total, offset, ids in pieces]
        columns = zip(*out) if out else [()] * len(_ARROW)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

    def take_closed(self) -> list:
        done, self.closed = self.closed, []
        return done

    def cut_open(self) -> None:
        """Close what is open as sequences with a power of two as length."""
        for free, _, pieces in self.open:
            left = self.size - free
            room, target = 0, None
            for doc, start, n, total, _, ids in pieces:
                at = 0
                while at < n:
                    if not room:
                        full = room = 1 << (left.bit_length() - 1)
                        target = self._new()
                        self.closed.append(target)
                    taken = min(room, n - at)
                    target[2].append((doc, start + at, taken, total, full - room, ids[4 * at:4 * (at + taken)]))
                    at, room, left = at + taken, room - taken, left - taken
        self.open = []


def _pack_texts(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, packer: Packer, part: int,
                keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents in ``batches``, handed on after every few documents."""
    end = array("I", [END_ID]).tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, ENCODED):
            few = batch.slice(at, ENCODED)
            for doc_id, text in zip(*(few.column(c).to_pylist() for c in ("id", "text"))):
                ids = (encoder.encode(text) if text else b"") + end
                packer.add(doc_id, 0, len(ids) // 4, ids)
            yield packer.rows(packer.take_closed(), part, False, keep_ids)
    yield packer.rows(packer.open, part, True, keep_ids)


def _first_id(level: int, part: int) -> int:
    return (level << 58) | (part << 32)


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE, most_open: int = OPEN, keep_ids: bool = False,
                   specials: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``vocabulary`` is the path of the rank file on every machine. A document is
    its token ids and a closing ``END_ID``; a null or empty text is that id
    alone. ``ids`` (little-endian unsigned 32-bit) comes along if ``keep_ids``.
    With ``specials`` the name of the special token in a text stands for that token;
    without, it is text like any other, so that documents can't end a sequence.
    Repeated rows and null ids are packed like any other document. ``size``
    must be a power of two, so that full sequences need no padding.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        packer = Packer(size, most_open, _first_id(0, part))
        yield from _pack_texts(batches, WordEncoder(vocabulary, specials), packer, part, keep_ids)

    def merging(level: int, last: bool):
        def merge(pieces: pa.Table) -> pa.Table:
            part = pieces.column("part")[0].as_py()
            packer = Packer(size, most_open, _first_id(level, part))
            for row in pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
                packer.add(row["doc_id"], row["start"], row["doc_tokens"], row["ids"])
            if last:
                packer.cut_open()
            return pa.Table.from_batches([packer.rows(packer.take_closed(), part, False, keep_ids),
                                          packer.rows(packer.open, part, True, keep_ids)])
        return merge

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = settled(rows.mapInArrow(pack, _PIECES))
    packed = pieces.where("NOT open")
    parts = (pieces.agg(F.max("part")).first()[0] or 0) + 1
    level = 0
    while level == 0 or parts > 1:
        level, parts = level + 1, -(-parts // MERGED)
        groups = pieces.where("open").withColumn("part", F.expr(f"part div {MERGED}")).groupBy("part")
        pieces = settled(groups.applyInArrow(merging(level, parts == 1), _PIECES))
        packed = packed.union(pieces.where("NOT open"))
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids]
    return packed.select(F.col("doc_id").alias(id_col), *columns)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return pack_documents(read_table(spark, root, "documents"), default_vocabulary(), specials=True)
