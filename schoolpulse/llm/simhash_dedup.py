"""Near duplicates by SimHash fingerprints and covering masks.

A fingerprint has 64 bits: each is the majority vote of that bit in the hashes
of all three-word shingles. Texts link if their fingerprints differ in
``RADIUS`` bits at most.

Every bit position gets a vector of ``RADIUS + 1`` binary digits other than
zero. A mask takes the positions whose vector has an odd product with the
mask's own vector. For any ``RADIUS`` positions some mask takes none of them,
so two linked fingerprints agree under at least one of the 15 masks and meet
in a bucket: no link can be missed. A bucket that holds many fingerprints is
cut again by the same rule over the positions that its mask left out. After
that only some 14 positions are free, which bounds a bucket by 2^14 or so
different fingerprints, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, settled
from .components import connected_components

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
BITS = 64
# Buckets with more different fingerprints than this are cut a second time.
MOST_IN_BUCKET = 2048


def covering_masks(places: list[int], radius: int = RADIUS) -> list[int]:
    """Masks over bit ``places``, of which one avoids any ``radius`` places."""
    vectors = range(1, 1 << (radius + 1))
    own = {place: 1 + k % len(vectors) for k, place in enumerate(places)}
    return [sum(1 << place for place, vector in own.items() if (vector & v).bit_count() % 2) for v in vectors]


def fingerprint(text: str | None) -> int:
    """The SimHash of a text; 0 if it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer than three words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), len(words) - width + 1)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        block = hashes[at:at + 8192].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t) for t in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], names=["id", "print"])


def spanning_links(prints: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket which chains of links connect, without loops."""
    found, rest = [], np.unique(prints)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= radius
            if near.any():
                found += [(int(x), int(y)) for y in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return found


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [pair for bucket in batch.column("prints") for pair in spanning_links(bucket.values.to_numpy())]
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints (column ``print``, each once).

    They connect exactly what all pairs within the radius would connect.
    """
    first = covering_masks(list(range(BITS)))
    finer = {m: [m | f for f in covering_masks([k for k in range(BITS) if not m >> k & 1])] for m in first}
    literal = lambda masks: F.array(*(F.lit(_signed(m)).cast("long") for m in masks))
    under = lambda rows: rows.withColumn("bucket", F.col("print").bitwiseAND(F.col("mask")))

    members = under(prints.select("print", F.explode(literal(first)).alias("mask")))
    sizes = members.groupBy("mask", "bucket").count().where("count > 1")
    cuts = F.create_map(*(x for m in first for x in (F.lit(_signed(m)).cast("long"), literal(finer[m]))))
    again = F.when(F.col("count") > MOST_IN_BUCKET, cuts[F.col("mask")]).otherwise(F.array("mask"))
    buckets = (under(members.join(sizes, ["mask", "bucket"]).select("print", F.explode(again).alias("mask")))
               .groupBy("mask", "bucket").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1"))
    return buckets.select("prints").mapInArrow(_bucket_links, "a long, b long").distinct()


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its ``fingerprint`` (hexadecimal) and ``component_id``.

    The component is the smallest id that links lead to, the row's own included.
    Null, empty and blank texts have fingerprint zero and link like any other.
    Rows that repeat an id or a text each have their row. Rows with a null id
    link others; their component is the smallest id reached, or null if there is
    none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = settled(rows.mapInArrow(_fingerprints, "id long, print long"))
    classes = settled(prints.groupBy("print").agg(F.min("id").alias("first")))
    parts = settled(connected_components(fingerprint_links(classes.select("print"))).withColumnRenamed("node", "print"))
    least = parts.join(classes, "print").groupBy("component").agg(F.min("first").alias("least"))
    reached = classes.join(parts.join(least, "component").select("print", "least"), "print", "left").select(
        "print", F.coalesce("least", "first").alias("component_id"))
    return prints.join(reached, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def simhash_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return simhash_duplicates(read_table(spark, root, "documents"))
