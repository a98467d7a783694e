"""Source divergence audit: how far the vocabularies of a language's sources differ.

Each language keeps the terms that enough of its documents use. A source's
counts of them, smoothed, become integer shares of a billion, and two sources
differ by the sum of the absolute differences of their shares over all terms.

Most sources never use most terms, so the matrix of sources by terms is kept
as a K-squared tree (K = 2): a square is cut into four until it is all zero or
a small leaf. Two rows of squares are walked together. Where both are all
zero, every term adds the same amount, so the whole square is priced by one
product; only squares that hold counts are opened, down to the leaves.

The matrix is dealt to tasks in blocks: terms by hash, and sources in bands of
``BAND``, each two of which meet in a task of their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, settled

LEAST_DOCS = 30
SMOOTHING = 5
SHARES = 1_000_000_000
TOP_TERMS = 50
BLOCK_TERMS, BAND, LEAF = 4096, 256, 16
# Different terms that a task counts before it hands them on.
HELD_TERMS = 1_000_000
# Term bytes: ASCII letters, in lower case, and all bytes of other characters; the rest become spaces.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``source``, ``term``, how often it occurs and in how many documents; a null term for each group seen."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)

    def taken() -> pa.RecordBatch:
        rows = [(lang, source, None, 0, 0) for lang, source in uses]
        rows += [(lang, source, term, n, holders[lang, source][term])
                 for (lang, source), terms in uses.items() for term, n in terms.items()]
        uses.clear(), holders.clear()
        langs, sources, terms, counts, docs = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
             pa.array(counts, pa.int64()), pa.array(docs, pa.int64())], names=["lang", "source", "term", "uses", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(_TERM_BYTES).split(b" ")
            uses[lang, source].update(terms)
            holders[lang, source].update(set(terms))
            del uses[lang, source][b""], holders[lang, source][b""]
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield taken()
    yield taken()


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count in billionths, from 1 on, in exact whole numbers."""
    wide = lambda c: c.cast("decimal(19,0)")
    scaled = wide(count + SMOOTHING) * F.lit(SHARES).cast("decimal(10,0)")
    return F.call_function("div", scaled, wide(total + SMOOTHING * terms)) + 1


class SquareTree:
    """A K-squared tree over a matrix of shares; a cell without a count has its row's ``zero`` share."""

    def __init__(self, zero: np.ndarray, rows: np.ndarray, cols: np.ndarray, shares: np.ndarray, width: int):
        self.zero, self.width = zero, width
        self.leaves: dict[tuple[int, int], np.ndarray] = {}
        for r, c, value in zip(rows.tolist(), cols.tolist(), shares.tolist()):
            leaf = self.leaves.get(key := (r // LEAF, c // LEAF))
            if leaf is None:
                leaf = self.leaves[key] = self._even(key[0])
            leaf[r % LEAF, c % LEAF] = value
        self.levels = [set(self.leaves)]
        while LEAF << (len(self.levels) - 1) < max(len(zero), width):
            self.levels.append({(r // 2, c // 2) for r, c in self.levels[-1]})

    def _even(self, r: int) -> np.ndarray:
        return np.repeat(self.zero[r * LEAF:(r + 1) * LEAF, None], LEAF, axis=1)

    def leaf(self, r: int, c: int) -> np.ndarray:
        found = self.leaves.get((r, c))
        return self._even(r) if found is None else found


def differences(one: SquareTree, two: SquareTree) -> np.ndarray:
    """Sum over all columns of the absolute differences between each row of ``one`` and of ``two``.

    If both are the same tree only the part above the diagonal is filled in full.
    """
    out = np.zeros((len(one.zero), len(two.zero)), np.int64)

    def walk(level: int, r: int, s: int, c: int) -> None:
        side = LEAF << level
        cols = min(side, one.width - c * side)
        if cols <= 0 or r * side >= len(one.zero) or s * side >= len(two.zero) or (one is two and r > s):
            return
        there = slice(r * side, (r + 1) * side), slice(s * side, (s + 1) * side)
        if (r, c) not in one.levels[level] and (s, c) not in two.levels[level]:
            out[there] += cols * np.abs(one.zero[there[0], None] - two.zero[None, there[1]])
        elif level == 0:
            a, b = one.leaf(r, c)[:, None, :cols], two.leaf(s, c)[None, :, :cols]
            out[there] += np.abs(a - b).sum(axis=2)
        else:
            for k in range(8):
                walk(level - 1, 2 * r + (k & 1), 2 * s + (k >> 1 & 1), 2 * c + (k >> 2))

    top = max(len(one.levels), len(two.levels)) - 1
    for tree in (one, two):
        while len(tree.levels) <= top:
            tree.levels.append({(r // 2, c // 2) for r, c in tree.levels[-1]})
    walk(top, 0, 0, 0)
    return out


def _block_differences(groups: pa.Table, counts: pa.Table) -> pa.Table:
    """What the terms of one block add to the difference of every two sources of two bands."""
    width = groups.column("width")[0].as_py()
    names, bands, zeros = (groups.column(c).to_numpy(zero_copy_only=False) for c in ("source", "band", "zero"))
    terms, uses = np.unique(counts.column("term").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    frequent = np.argsort(np.argsort(-np.bincount(uses, minlength=len(terms)), kind="stable"))  # full columns side by side
    cols, sources = frequent[uses] if len(terms) else uses, counts.column("source").to_pylist()
    shares = counts.column("share").to_numpy()

    def tree(band: int) -> tuple[np.ndarray, SquareTree]:
        own = names[bands == band]
        place = {name: k for k, name in enumerate(own)}
        rows = np.array([place.get(s, -1) for s in sources], np.int64)
        here = rows >= 0
        return own, SquareTree(zeros[bands == band], rows[here], cols[here], shares[here], width)

    low, high = (groups.column(c)[0].as_py() for c in ("low", "high"))
    left = tree(low)
    right = left if low == high else tree(high)
    value = differences(left[1], right[1])
    a, b = np.triu_indices(len(value), 1) if low == high else np.indices(value.shape).reshape(2, -1)
    return pa.table({"lang": pa.array([groups.column("lang")[0].as_py()] * len(a), pa.string()),
                     "a": pa.array(left[0][a], pa.string()), "b": pa.array(right[0][b], pa.string()),
                     "value": pa.array(value[a, b], pa.int64())})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Per language and source: its distance to every other source, and the terms it overuses most.

    Reads ``text``, ``lang`` and ``source``; a null in any of them counts as an
    empty string. Terms are runs of letters and of all characters beyond ASCII. A
    language keeps the terms of ``least_docs`` documents or more; repeated rows
    count each time. Part ``pair`` has one row per other source, with the summed
    difference of shares. Part ``term`` has the ``TOP_TERMS`` terms whose share is
    furthest above the language's own. A source without terms still has its
    pairs; without any kept term all differences are 0.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    counted = docs.select(text("lang").alias("lang"), text("source").alias("source"), text("text").cast("binary").alias("text")).mapInArrow(
        _term_counts, "lang string, source string, term string, uses long, docs long")
    by_term = Window.partitionBy("lang", "term")
    kept = settled(counted.repartition("lang", "term").groupBy("lang", "term", "source")
                   .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
                   .withColumns({"in_docs": F.sum("docs").over(by_term), "all_uses": F.sum("uses").over(by_term)})
                   .where(F.col("term").isNull() | (F.col("in_docs") >= least_docs))
                   .select("lang", "term", "source", "uses", "all_uses"))
    terms = kept.where("term IS NOT NULL")

    langs = (terms.groupBy("lang", "term").agg(F.first("all_uses").alias("uses")).groupBy("lang")
             .agg(F.count(F.lit(1)).alias("terms"), F.sum("uses").alias("lang_total")))
    groups = (kept.groupBy("lang", "source").agg(F.sum("uses").alias("total")).join(langs, "lang", "left")
              .fillna(0, ["terms", "lang_total"]))
    sizes = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BAND).alias("bands"))
    groups = settled(groups.join(sizes, "lang").select(
        "*", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).alias("blocks"),
        F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).alias("zero"),
        F.pmod(F.xxhash64("source"), "bands").alias("band")))
    shares = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "bands", "band", F.pmod(F.xxhash64("term"), "blocks").alias("block"),
        share(F.col("uses"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("all_uses"), F.col("lang_total"), F.col("terms")).alias("lang_share"))

    def met(rows: DataFrame) -> DataFrame:
        """Each row once for every band that its own band meets."""
        return (rows.withColumn("other", F.explode(F.expr("sequence(0L, bands - 1)")))
                .withColumns({"low": F.least("band", "other"), "high": F.greatest("band", "other")}))

    widths = (shares.select("lang", "block", "term").distinct().groupBy("lang", "block").agg(F.count(F.lit(1)).alias("width")))
    rows = (groups.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).join(widths, ["lang", "block"], "left")
            .fillna(0, ["width"]))
    task = ["lang", "block", "low", "high"]
    found = met(shares).select(*task, "source", "term", "share").toDF(*task, "source", "term", "share")  # columns of its own
    pairs = (met(rows).select(*task, "source", "band", "zero", "width").groupBy(*task).cogroup(found.groupBy(*task))
             .applyInArrow(_block_differences, "lang string, a string, b string, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("x"), "value")
    overused = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"),
                                                         (F.col("share") - F.col("lang_share")).alias("value"))
    return (_ranked(both.select("lang", "x.source", "x.item", "value"), "pair")
            .union(_ranked(overused, "term").where(F.col("rank") <= TOP_TERMS)))


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    return source_divergence(read_table(spark, root, "documents"))
