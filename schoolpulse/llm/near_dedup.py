"""Near duplicates: MinHash bands propose links, whole shingle sets confirm them.

1. Every text becomes its set of five-word shingles, hashed to 64 bits. A
   hundred universal hashes of the set give its signature, cut into bands of
   a few minima: for a similarity of 0.85 twenty bands of five, for 0.8 twenty-five
   of four. Two sets that are just similar enough miss each other in all bands with
   a probability of 1 in 100,000 at most.
2. Documents with the same set are one class, whatever their number, and only
   the class's smallest id goes on.
3. Classes that share a band are a bucket. Not all pairs of a bucket are
   compared: first each class with the bucket's hub, the one with most company
   in all its buckets, and only classes that these links leave in different
   components with each other. Members of one component need no further link, so
   no component is ever lost. Around a crowded hub, two classes can only link if
   they share some of what sets them apart from the hub, so only those that have
   enough rare differences in common meet.
4. A pair goes on if its signatures agree well enough, and counts as a link if
   the whole shingle sets do.
5. Components of the links come from alternating large-star and small-star.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, settled
from .components import connected_components

SHINGLE_WORDS = 5
MINIMA, MOST_ROWS = 100, 5
PERCENT = 85  # least similarity of a link unless the caller gives another
# Keys from here on stand for further texts under an id that has one already.
SPARE_KEYS = 1 << 62
# Documents of a bucket that one task compares with as many others.
BLOCK = 256
# Ids that stand for several rows are sent to every task up to this number.
SENT_IDS = 100_000

_draw = np.random.default_rng(20)
_odd = lambda n: _draw.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_MIX = _odd(SHINGLE_WORDS)
_SCALE, _SHIFT = _odd(MINIMA), _odd(MINIMA)
_BAND_MIX, _SET_MIX = _odd(MOST_ROWS), _odd(2)


def band_rows(percent: int) -> int:
    """The most minima in a band with which sets of this similarity hardly ever miss each other."""
    for rows in (5, 4, 2):
        if (1 - (percent / 100) ** rows) ** (MINIMA // rows) <= 1e-5:
            return rows
    return 1


# Signatures keep a byte and a bit of each minimum. A pair isn't compared in full
# if fewer bytes agree, or more bits differ, than at the least similarity of a
# link, by four standard deviations.
def least_agreement(percent: int) -> int:
    """Percentage of signature bytes that agree in a possible link."""
    return percent - math.ceil(4 * math.sqrt(percent * (100 - percent) / MINIMA))


def most_bits_apart(percent: int) -> int:
    """Signature bits that differ in a possible link."""
    share = (100 - percent) / 200
    return math.ceil(MINIMA * share + 4 * math.sqrt(MINIMA * share * (1 - share)))


def _scrambled(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    with fewer than five words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, np.uint64)
    for k in range(width):
        total += hashes[k:k + last] * _WORD_MIX[k]
    return np.unique(_scrambled(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every universal hash over a set that isn't empty."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):  # a block stays in the processor's cache
        block = np.multiply.outer(_SCALE, shingles[i:i + 2048])
        block += _SHIFT[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per text: set size, two hashes of the whole set, bands of ``width`` minima and signature (null without shingles)."""
    count = MINIMA // width
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        minima = np.array([signature(s) for s in sets if len(s)], np.uint64).reshape(-1, count, width)
        bands = _scrambled((minima * _BAND_MIX[:width]).sum(axis=2, dtype=np.uint64) + np.arange(count, dtype=np.uint64))
        mixed = _scrambled(minima.reshape(len(minima), -1))
        bits = np.packbits(np.pad((mixed >> np.uint64(63)).astype(bool), ((0, 0), (0, -MINIMA % 64))), axis=1)
        prints = [np.array([_scrambled(s * m).sum(dtype=np.uint64) for m in _SET_MIX], np.uint64).view(np.int64)
                  for s in sets if len(s)]

        def lists(values, kind: pa.DataType) -> pa.Array:
            found = iter(values)
            return pa.array([next(found) if len(s) else None for s in sets], pa.list_(kind))

        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), lists(prints, pa.int64()),
             lists(bands.view(np.int64), pa.int64()), lists(mixed.astype(np.uint8).view(np.int8), pa.int8()),
             lists(bits.view(np.int64), pa.int64())],
            names=["id", "n_shingles", "print", "bands", "marks", "bits"])


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two whole shingle sets make a link."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _signatures_agree(percent: int) -> Column:
    """Whether two signatures leave a link possible: first by bits, which is fast, then by bytes."""
    apart = sum(F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(-(-MINIMA // 64)))
    same = F.aggregate(F.zip_with("marks_a", "marks_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return (apart <= most_bits_apart(percent)) & (same * F.lit(100.0 / MINIMA) >= least_agreement(percent))


def _side(df: DataFrame, end: str) -> DataFrame:
    """``df`` for one end of a pair: its id as ``end``, other columns marked with it."""
    return df.select(*(F.col(c).alias(end if c == "id" else f"{c}_{end}") for c in df.columns))


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are near duplicates."""
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(shingle_set(x), shingle_set(y), percent) for x, y in zip(a, b)], dtype=bool)

    likely = (pairs.join(_side(classes, "a"), "a").join(_side(classes, "b"), "b")
              .where(_signatures_agree(percent)).select("a", "b"))
    return (likely.join(_side(texts, "a"), "a").join(_side(texts, "b"), "b")
            .where(F.pandas_udf(alike, "boolean")("text_a", "text_b")).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per document: its component of near duplicates.

    Texts link if their shingle sets share ``percent`` % of their union or more.

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept``, true for that smallest id.
    Null, empty and blank texts have no shingles and link with nothing. Rows
    with a null id are components of their own with a null ``component_id``
    and are kept. Rows that repeat an id count as one document for links.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    width = band_rows(percent)
    sketches = settled(rows.mapInArrow(lambda batches: _sketches(batches, width), "id long, n_shingles long, print array<long>, "
                                       "bands array<long>, marks array<tinyint>, bits array<long>"))
    classes = sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy("print").agg(F.min("id").alias("first"))
    ids = settled(sketches.select("id", "n_shingles", "print").join(classes, "print", "left"))
    members = ids.where("first IS NOT NULL AND id IS NOT NULL").select(F.col("id").alias("a"), F.col("first").alias("b"))
    heads = settled(sketches.join(classes, "print").where("id = first").select("id", "bands", "marks", "bits")
                    .dropDuplicates(["id"]))
    banded = heads.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = settled(banded.join(shared, "bucket"))
    company = buckets.groupBy("id").agg(F.sum("members").alias("company"))
    classes = settled(heads.select("id", "marks", "bits").join(company, "id"))
    texts = settled(rows.join(classes.select("id"), "id").dropDuplicates(["id"]))
    hubs = (buckets.join(classes.select("id", "company"), "id").groupBy("bucket")
            .agg(F.min_by("id", F.struct(-F.col("company"), "id")).alias("hub")))
    spokes = settled(buckets.join(hubs, "bucket").where("id <> hub").select("bucket", "hub", "id"))
    classes = classes.select("id", "marks", "bits")

    links = settled(_confirmed(spokes.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(),
                               classes, texts, percent))
    found = connected_components(links)
    placed = spokes.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    split = (placed.groupBy("bucket").agg(F.min("component").alias("c"), F.max("component").alias("d"))
             .where("c < d").select("bucket"))
    open_ = settled(placed.join(split, "bucket").select("hub", "id", "component").distinct())
    known = found.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    links = known.union(_across(_meetings(open_, texts, percent), classes, texts, percent))

    found = connected_components(links.union(members))
    component = F.coalesce("component", "id")
    return (ids.join(found.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))


def _differences(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """How each text's shingles differ from its hub's, and how many differences it must share with another text.

    With d(x) differences from the hub h, texts x and y link if they share
    (w(x) + w(y)) / 2 differences or more, where w(x) = d(x) - |x| * (100 - percent) / (100 + percent).
    Texts with w(x) up to -w(h) link with the hub itself, so of two texts in different
    components one has more. ``least`` holds for texts whose partner has no smaller w,
    ``least_far`` for any partner; it is null where w is too small for a partner with less.
    """
    total, rest = 100 + percent, 100 - percent
    for batch in batches:
        parts, least, least_far, last, hub = [], [], [], None, None
        for key, center, text in zip(*(batch.column(c).to_pylist() for c in ("hub", "text_hub", "text"))):
            if key != last:
                last, hub = key, shingle_set(center)
            own = shingle_set(text)
            apart = np.setxor1d(own, hub, assume_unique=True)
            w, edge = total * len(apart) - rest * len(own), rest * len(hub)
            parts.append(apart.view(np.int64))
            least.append(-(-w // total) if w > edge else (w + edge) // (2 * total) + 1)
            least_far.append(-((edge - w) // (2 * total)) if w > edge else None)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("hub", "id", "component")), pa.array(least, pa.int64()),
             pa.array(least_far, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
            names=["hub", "id", "component", "least", "least_far", "parts"])


def _meetings(open_: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Buckets in which all documents around a hub meet that may have a link into another component.

    Up to ``BLOCK`` documents around a hub are one bucket. Of more, those meet that have one of
    their rarest differences from the hub in common: two sets that share n elements share
    one even without the n - 1 most frequent elements of each.
    """
    sized = open_.join(open_.groupBy("hub").agg(F.count(F.lit(1)).alias("members")), "hub")
    few = sized.where(F.col("members") <= BLOCK).select(F.col("hub").alias("bucket"), "id", "component")
    many = (sized.where(F.col("members") > BLOCK).select("hub", "id", "component").join(texts, "id")
            .join(texts.select(F.col("id").alias("hub"), F.col("text").alias("text_hub")), "hub"))
    parts = many.mapInArrow(lambda batches: _differences(batches, percent), "hub long, id long, component long, "
                            "least long, least_far long, parts array<long>").withColumn("part", F.explode("parts")).drop("parts")
    holders = Window.partitionBy("hub", "part")
    frequent = Window.partitionBy("hub", "id").orderBy(F.desc("holders"), "part")
    rare = (parts.withColumn("holders", F.count(F.lit(1)).over(holders)).where("holders > 1")
            .withColumn("place", F.row_number().over(frequent))
            .select("hub", "part", "id", "component", (F.col("place") >= F.col("least")).alias("near"),
                    F.coalesce(F.col("place") >= F.col("least_far"), F.lit(False)).alias("far")).where("near OR far"))
    met = (rare.withColumn("open", F.max("near").over(holders) & F.max("far").over(holders)
                           & (F.min("component").over(holders) < F.max("component").over(holders)))
           .where("open").select(F.xxhash64("hub", "part").alias("bucket"), "id", "component"))
    return settled(few.union(met))


def _links_between(group: pa.Table, percent: int) -> pa.Table:
    """Links of two blocks of documents; none inside a component, and one at most between two.

    Rows of the first block have ``side`` 0, of the second 1. If both are the same
    block, all rows have ``side`` 2 and are compared with each other.
    """
    ids, parts, sides = (group.column(c).to_pylist() for c in ("id", "component", "side"))
    marks = np.array(group.column("marks").to_pylist(), np.int8)
    sets = [shingle_set(t) for t in group.column("text").to_pylist()]
    top = {p: p for p in parts}

    def root(p: int) -> int:
        while top[p] != p:
            top[p] = p = top[top[p]]
        return p

    found = []
    for x, side in enumerate(sides):
        if side == 1:
            continue
        agree = (marks == marks[x]).mean(axis=1) * 100 >= least_agreement(percent)
        for y in np.flatnonzero(agree):
            if not (sides[y] == 1 or side == 2 and y > x) or root(parts[x]) == root(parts[y]):
                continue
            if similar(sets[x], sets[y], percent):
                top[root(parts[x])] = root(parts[y])
                found.append((ids[x], ids[y]))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of every two blocks of a bucket, the documents that may have a link into another component."""
    for batch in batches:
        found = []
        for number, members in zip(batch.column("pair").to_pylist(), batch.column("members")):
            columns = members.values.flatten()
            ids, parts, sides = (columns[k].to_numpy(zero_copy_only=False) for k in range(3))
            marks = columns[3].flatten().to_numpy().reshape(len(ids), MINIMA)
            agree = np.zeros((len(ids), len(ids)), np.uint8)
            for minimum in marks.T:
                agree += minimum[:, None] == minimum[None]
            agree = (agree * (100 / MINIMA) >= least_agreement(percent)) & (parts[:, None] != parts[None])
            agree &= (sides[:, None] != sides[None]) | (sides[:, None] == 2)
            found += [(number, ids[k], parts[k], sides[k]) for k in np.flatnonzero(agree.any(axis=1))]
        columns = zip(*found) if found else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
                                         names=["pair", "id", "component", "side"])


def _across(open_: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All links between the components that still share a bucket.

    A bucket is dealt to blocks of about ``BLOCK`` documents and every two blocks
    are compared in one place, so no task holds a whole bucket and no pair becomes a
    row unless it is a link. Signatures go first; texts follow only for documents
    that may have a link. Buckets with the same members count once.
    """
    sizes = open_.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = (open_.select("bucket", "id", "component").join(sizes, "bucket").join(classes.select("id", "marks"), "id")
             .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    pairs = (dealt.groupBy("bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
             .agg(F.array_sort(F.collect_list(F.struct("id", "component", side.alias("side"), "marks"))).alias("members"))
             .withColumn("pair", F.xxhash64("members.id", "members.side")).select("pair", "members").dropDuplicates(["pair"]))
    wanted = settled(pairs.mapInArrow(lambda batches: _possible(batches, percent), "pair long, id long, component long, side int"))
    return (wanted.join(classes.select("id", "marks"), "id").join(texts, "id").groupBy("pair")
            .applyInArrow(lambda group: _links_between(group, percent), "a long, b long"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """One document of each component, with all its columns.

    Rows with a null id all stay. Different texts under one id are documents of
    their own; of rows that repeat both id and text one stays.
    """
    known = docs.where(F.col(id_col).isNotNull()).withColumn("__digest", F.xxhash64(text_col))
    shared = settled(known.groupBy(F.col(id_col).alias("__id"))
                     .agg(F.min("__digest").alias("__first"), F.max("__digest").alias("__last"), F.count(F.lit(1)).alias("__rows"))
                     .where("__rows > 1").select("__id", "__first", "__last"))
    key = F.col(id_col).cast("long")
    repeated = shared.count()
    if repeated:
        listed = F.broadcast(shared) if repeated <= SENT_IDS else shared
        spare = F.lit(SPARE_KEYS) + F.shiftrightunsigned(F.xxhash64(id_col, "__digest"), 2)
        known = known.join(listed, F.col(id_col) == F.col("__id"), "left")
        key = F.when((F.col("__first") < F.col("__last")) & (F.col("__digest") != F.col("__first")), spare).otherwise(key)
    keyed = known.withColumn("__key", key)
    kept = near_duplicates(keyed, "__key", text_col, percent).where("kept").select("__key").distinct()
    found = keyed.join(kept, "__key", "left_semi")
    if repeated:
        one = Window.partitionBy("__key").orderBy("__key")
        found = found.withColumn("__copy", F.row_number().over(one)).where("__copy = 1")
    return found.select(*docs.columns).union(docs.where(F.col(id_col).isNull()))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(read_table(spark, root, "documents"))
