"""SimHash duplicates, token alignment and source divergence against brute-force versions."""

from __future__ import annotations

import bisect
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from schoolpulse.llm import alignment, divergence, simhash_dedup
from tests.llm.rows import DOCS, ODD, documents, prose

lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# ------------------------------------------------------------ SimHash

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_some_mask_avoids_any_three_bits():
    masks = simhash_dedup.covering_masks(list(range(64)))
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in combinations(range(64), 3))


def test_simhash_duplicates_equal_brute_force(spark):
    base = prose(5, 400).split()
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 400, 9)]
    texts = ODD + copies + [" ".join(base), " ".join(base), prose(6, 400), "", "One TWO", "one two"]
    ids = [None, *range(100, 99 + len(texts))]
    got = Counter(map(tuple, simhash_dedup.simhash_duplicates(documents(spark, texts, ids=ids)).collect()))

    prints = [plain_fingerprint(t) for t in texts]
    top = {p: p for p in prints}
    root = lambda p: p if top[p] == p else root(top[p])
    for a, b in combinations(sorted(top), 2):
        if (a ^ b).bit_count() <= 3:
            top[root(b)] = root(a)
    least = {}
    for p, k in zip(prints, ids):
        least[root(p)] = min((x for x in (least.get(root(p)), k) if x is not None), default=None)
    assert len(least) < len(top) < len(texts)  # there are links between different fingerprints, and equal ones
    assert got == Counter((k, f"{p:016x}", least[root(p)]) for p, k in zip(prints, ids))


def test_crowded_buckets_are_cut_again_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "MOST_IN_BUCKET", 4)
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    near = {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for _ in range(200)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    prints = spark.createDataFrame([(signed(p),) for p in near | {draw.getrandbits(64) for _ in range(50)}], "print long")
    top = {r[0]: r[0] for r in prints.collect()}
    found = {k: k for k in top}

    def parts(links, of):
        root = lambda p: p if of[p] == p else root(of[p])
        for a, b in links:
            of[root(b)] = root(a)
        groups = defaultdict(set)
        for p in of:
            groups[root(p)].add(p)
        return {frozenset(g) for g in groups.values()}

    links = [tuple(r) for r in simhash_dedup.fingerprint_links(prints).collect()]
    apart = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    assert all(apart(a, b) <= 3 for a, b in links)
    assert parts(links, found) == parts([x for x in combinations(list(top), 2) if apart(*x) <= 3], top)


# ------------------------------------------------------------ token alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_BPE, alignment.PIECE_BPE)]
# Made up to hold every kind of gap, punctuation, special token and cut character.
GAPS = [" lead", "trail  ", "a  b   c", "x\n\ny z", "a\n\n b", "\n \nb", "a\n \n c", "q \n", "x 　y", "a\x1cb \x1c c",
        "it's, l'eau. 'strength' don't;", "▁x", "<|endoftext|> <s> </s> <0x0A> <unk>", "(a) b),c.d!?e", "é, ñ. ü)x", "a .b"]


def plain_alignment(texts):
    own = alignment.Aligner(*FILES)

    def spans(tokens):
        at, out = 0, []
        for t in tokens:
            out.append((at, at := at + len(t)))
        return out

    docs, count = [], Counter()
    for text in texts:
        a = own.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = own.b.encode(text) if text else []
        a_bytes, b_bytes = [own.a_bytes[k] for k in a], [own.b_bytes[k] for k in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            docs.append(None)
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        links, groups, j = Counter(), defaultdict(lambda: ([], [])), 0
        for side, ids, found in ((0, a, a_spans), (1, b, b_spans)):
            for k, (_, end) in zip(ids, found):
                groups[bisect.bisect_left(cuts, end)][side].append(str(k))
        for k, (begin, end) in zip(a, a_spans):
            while b_spans[j][1] <= begin:
                j += 1
            for other, (start, _) in zip(b[j:], b_spans[j:]):
                if start >= end:
                    break
                links[k, other] += 1
        count.update(links.keys())
        shown = ";".join("|".join(map(",".join, groups[g])) for g in range(len(cuts)))
        docs.append((len(a), len(b), len(cuts), links, hashlib.sha256(shown.encode()).hexdigest()))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else
            (*d[:3], sum(d[3].values()), sum(n for p, n in d[3].items() if count[p] == best[p[0]]),
             sum(n * count[p] for p, n in d[3].items()), d[4]) for d in docs]


@pytest.mark.parametrize("sent", [alignment.SENT_PAIRS, 0])
def test_alignment_equals_brute_force(spark, monkeypatch, sent):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    texts = [t for t in ODD if not t or len(t) < 10_000] + GAPS
    got = alignment.align_tokens(documents(spark, texts), *FILES).collect()
    assert sorted(map(tuple, got)) == [(k, *row) for k, row in enumerate(plain_alignment(texts))]


def test_no_piece_joins_what_texts_are_cut_between():
    pieces = alignment.Aligner(*FILES).b
    for k in range(pieces.get_piece_size()):
        if not (pieces.is_byte(k) or pieces.is_control(k)):
            piece = pieces.id_to_piece(k)
            assert "▁" not in piece.lstrip("▁") and len(alignment._CLOSING.split(piece)) == 1


def test_nothing_to_align(spark):
    assert alignment.align_tokens(spark.createDataFrame([], DOCS), *FILES).count() == 0


# ------------------------------------------------------------ source divergence

def plain_divergence(rows, least):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [lower(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= least)
        own = {s: c for (k, s), c in uses.items() if k == lang}
        shares = lambda c: [1 + 10**9 * (c[t] + 5) // (sum(c[t] for t in kept) + 5 * len(kept)) for t in kept]
        every = shares(sum((Counter(c) for c in own.values()), Counter()))
        by_source = {s: shares(c) for s, c in own.items()}
        for s, mine in by_source.items():
            pairs = sorted((-sum(abs(p - q) for p, q in zip(mine, other)), o.encode()) for o, other in by_source.items() if o != s)
            over = sorted((q - p, t.encode()) for t, p, q in zip(kept, mine, every) if own[s][t] and p > q)[:50]
            out |= {(lang, s, part, item.decode(), -value, k) for part, found in (("pair", pairs), ("term", over))
                    for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("band, block", [(256, 4096), (4, 16)])
def test_divergence_equals_brute_force(spark, monkeypatch, band, block):
    """Small bands and blocks deal the matrix to many tasks."""
    monkeypatch.setattr(divergence, "BAND", band)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    draw = random.Random(1)
    texts = [t for t in ODD if not t or len(t) < 10_000] + [prose(k, draw.randrange(60)) + " Élan, 漢字" for k in range(120)]
    langs = [draw.choice(["en", "de", None, ""]) for _ in texts]
    sources = [draw.choice(["a", "b", "é", None, *map(str, range(9))]) for _ in texts]
    docs = documents(spark, texts + ["!", "rare"], langs + ["xx", "xx"], sources + ["one", "two"])
    got = [tuple(r) for r in divergence.source_divergence(docs, least_docs=3).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence([(r.text, r.lang, r.source) for r in docs.collect()], 3)


def test_square_tree_equals_dense_sums():
    draw = np.random.default_rng(4)
    zero, width = draw.integers(1, 9, 70), 200
    dense = np.repeat(zero[:, None], width, axis=1)
    rows, cols = draw.integers(0, 70, 90), draw.integers(0, 40, 90)
    dense[rows, cols] = 50
    tree = divergence.SquareTree(zero, rows, cols, np.full(90, 50), width)
    want = np.abs(dense[:, None] - dense[None]).sum(axis=2)
    above = np.triu_indices(70, 1)
    assert (divergence.differences(tree, tree)[above] == want[above]).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert divergence.source_divergence(none).count() == simhash_dedup.simhash_duplicates(none).count() == 0
