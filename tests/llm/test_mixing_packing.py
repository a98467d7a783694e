"""Source mixing against its targets, packing against an exact round trip."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from schoolpulse.llm import mixing, packing

from .rows import ODD, documents, prose


def test_permutation_is_a_bijection(spark):
    for size in (1, 2, 7, 1000):
        rows = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(size))


def test_mix_meets_its_targets(spark):
    sources = ["a"] * 20 + ["b"] * 200 + ["c"] * 100 + [None] * 50
    docs = documents(spark, [prose(k, 20 + k % 300) for k in range(370)], sources=sources)
    rows = mixing.mix_report(docs).collect()
    by = defaultdict(lambda: [0, 0, 0.0, 0])
    for r in rows:
        own = by[sources[r.doc_id]]
        own[0], own[1], own[2], own[3] = own[0] + r.size, r.source_size, r.target, own[3] + r.taken
        assert 0 <= r.taken <= 3 * r.size
    total = sum(v[0] for v in by.values())
    assert by["a"][2] == 3 * by["a"][0]  # the smallest source wants more than it may repeat
    left = total - by["a"][2]
    for source, weight in (("b", 2), ("c", 1), (None, 5)):
        most = 3 * by[source][0]
        assert by[source][2] <= most + 1e-6
    assert abs(sum(v[2] for v in by.values()) - total) < 1e-6 * total and left > 0
    for size, source_size, target, taken in by.values():
        assert size == source_size and abs(taken - target) <= 0.02 * target + 64
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_report(docs).collect()), key=str)


def test_mixed_documents_hold_the_reported_words(spark):
    docs = documents(spark, [*ODD, *(prose(k, 100) for k in range(60))])
    report = {r.doc_id: r.taken for r in mixing.mix_report(docs).collect()}
    mixed, words = mixing.mix_documents(docs), defaultdict(int)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.encode().split())
        assert r.n_chars == len(r.text)
    assert dict(words) == {k: n for k, n in report.items() if n}


def test_mixed_texts_are_cut_from_their_documents_as_they_stand(spark):
    spaced = [prose(k, 400).replace(" ", "\n\n", 40).replace(" ", "  ", 30) for k in range(80)]
    docs = documents(spark, [*ODD, *spaced], sources=["a"] * 30 + ["b"] * (len(ODD) + 50))
    texts = {r.doc_id: r.text for r in docs.collect()}
    mixed = mixing.mix_documents(docs).collect()
    assert all(r.text in texts[r.doc_id] and r.text.strip(" \n") for r in mixed)
    whole = sum(r.text == texts[r.doc_id] for r in mixed)
    assert 0 < whole < len(mixed)


def test_shards_have_their_drawn_counts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 100)
    sources = ["a"] * 40 + ["b"] * 300 + ["c"] * 100
    docs = documents(spark, [prose(k, mixing.BLOCK_WORDS) for k in range(440)], sources=sources)  # a block each
    sizes = docs.select("source", F.lit(mixing.BLOCK_WORDS).cast("long").alias("size"))
    drawn = mixing.draw_slots(mixing.source_targets(sizes)).groupBy("shard", "source_no").count().collect()
    found = mixing.sharded_texts(docs).groupBy("__shard", "source").count().collect()
    assert {(r[0], "abc"[r[1] - 1]): r[2] for r in drawn} == {(r[0], r[1]): r[2] for r in found}
    assert len({r[0] for r in found}) > 3


def test_copies_of_a_document_lie_apart(spark):
    docs = documents(spark, [prose(k, 200) for k in range(120)], sources=["a"] * 20 + ["b"] * 100)
    order = [r.doc_id for r in mixing.mix_documents(docs).collect()]
    assert len(order) > len(set(order)) and all(a != b for a, b in zip(order, order[1:]))


@pytest.mark.parametrize("specials", [False, True])
def test_packing_round_trip(spark, specials):
    texts = [*ODD, "two  spaces ", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>c  <|endoftext|>\n", *(prose(k, 5 * k) for k in range(150))]
    docs = documents(spark, texts).repartition(5)
    pieces = packing.pack_documents(docs, packing.default_vocabulary(), keep_ids=True, specials=specials).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not specials
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for k, text in enumerate(texts):
        parts = sorted(of_doc[k], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
    for parts in of_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        size = sum(p.length for p in parts)
        assert size <= 1024 and size & (size - 1) == 0  # nothing to pad


def test_packing_hands_on_pieces_after_every_few_documents():
    texts = [prose(k, 300) for k in range(1000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "text": texts})
    packer = packing.Packer(packing.SEQUENCE, packing.OPEN, 0)
    out = list(packing._pack_texts(iter([batch]), packing.WordEncoder(packing.default_vocabulary()), packer, 0, True))
    pieces = sum(b.num_rows for b in out)
    assert pieces >= 1000 and max(b.num_rows for b in out) <= pieces / 5
    assert {doc for b in out for doc in b.column("doc_id").to_pylist()} == set(range(1000))


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert mixing.mix_report(docs).count() == 0 and mixing.mix_documents(docs).count() == 0
    assert packing.pack_documents(docs, packing.default_vocabulary()).count() == 0
