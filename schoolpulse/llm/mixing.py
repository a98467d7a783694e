"""Mixing sources to target weights, block by block.

The words of each source form one long stream, cut into blocks of a fixed
number of words. A source's target gives it a number of slots in the mix.
Every slot goes to a pseudorandom output shard, so the counts of a source over
the shards are one multinomial draw whose total is the source's quota: the
shards vary as a mix should, the whole corpus meets its targets. Slot ``k`` of
a source takes the block at place ``k`` of a pseudorandom permutation of the
source's blocks, starting over after the last block, and blocks join the
documents they came from by index. Blocks that are neighbours in a document stay
together: each run of them is one text, cut from the document as it stands, in the
shard and at the place of the slot that holds its first words.

The permutation is the swap-or-not shuffle: in every round an index and its
mirror image change places or not, by a hash of the pair. It is a bijection
for any number of blocks and needs no table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD, read_table, settled

GAP = r"[\x20\x09-\x0D]"
BLOCK_WORDS = 64
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SHARD_SLOTS = 16384
ROUNDS = 16
LANE_DOCS = 4096
CHUNK = 65536


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source (ordered, nulls last): its size and how many words the mix should take.

    ``weights`` repeat over the ordered sources and share the words of the
    corpus; no target exceeds ``epochs`` times its source, what is above goes
    to the other sources by weight. The level at which that settles is the
    largest of the candidate levels below. Works on one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    pick = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("source_docs"))
              .withColumn("source_no", F.row_number().over(ordered))
              .withColumn("weight", pick.cast("double"))
              .withColumn("most", F.col("source_size") * F.lit(float(epochs)))
              .withColumn("level", F.col("most") / F.col("weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (totals.withColumn("candidate", left / share)
            .withColumn("water", F.max("candidate").over(everything))
            .select("source", "source_no", "source_size", "source_docs",
                    F.least("most", F.col("water") * F.col("weight")).alias("target")))


def permuted(index: Column, size: Column, key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 .. size - 1."""
    def swap_or_not(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.xxhash64(key, turn) - x, size)
        coin = F.xxhash64(F.greatest(x, mirror), turn, key).bitwiseAND(F.lit(1))
        return F.when(coin == 1, mirror).otherwise(x)

    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(turns, index.cast("long"), swap_or_not)


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as slots: output shard, source, the block that fills the slot, and its ``turn``.

    ``turn`` is the slot's place among those of its source, from 0 to 1, so that
    slots of all sources alternate when ordered by it.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    quotas = (targets.where("source_size > 0")
              .withColumn("blocks", blocks)
              .withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
              .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(1))) / SHARD_SLOTS))
              .where("slots > 0"))
    chunks = (quotas.select("source_no", "blocks", "slots", "shards",
                            F.explode(F.expr(f"sequence(0L, (slots - 1) div {CHUNK})")).alias("chunk"))
              .repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "chunk"))
    slots = chunks.select("source_no", "blocks", "slots", "shards", F.explode(F.expr(
        f"sequence(chunk * {CHUNK}, least(slots, (chunk + 1) * {CHUNK}) - 1)")).alias("slot"))
    return slots.select(
        F.pmod(F.xxhash64("source_no", "slot"), F.col("shards")).alias("shard"), "source_no", "slot",
        ((F.col("slot") + 0.5) / F.col("slots")).alias("turn"),
        permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.col("source_no")).alias("block"))


def placed(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Each row's place in its source's stream of words, without one task per source.

    Rows are dealt to lanes of about ``LANE_DOCS`` rows; running sums inside a
    lane are shifted by the sizes of the lanes before it.
    """
    lanes = F.floor(F.col("source_docs") / LANE_DOCS) + 1
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("lane", F.pmod(F.xxhash64("id"), lanes)))
    inside = Window.partitionBy("source_no", "lane").orderBy("id", "size", "row")
    starts = Window.partitionBy("source_no").orderBy("lane")
    shift = (rows.groupBy("source_no", "lane").agg(F.sum("size").alias("lane_size"))
             .select("source_no", "lane", (F.sum("lane_size").over(starts) - F.col("lane_size")).alias("shift")))
    return (rows.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
            .join(shift, ["source_no", "lane"])
            .withColumn("place", F.col("shift") + F.col("inside")))


def mixed_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The pieces of every document that lie in one block, and how often the mix takes them.

    ``start`` counts the words of the document before the piece. ``takes`` has the
    turn and the shard of each time, in order. A document without words has one
    piece of length 0.
    """
    sizes = settled(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.col(source_col).alias("source"), F.xxhash64(text_col).alias("digest"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = settled(source_targets(sizes))
    times = draw_slots(targets, block_words).groupBy("source_no", "block").agg(
        F.count(F.lit(1)).alias("times"), F.array_sort(F.collect_list(F.struct("turn", "shard"))).alias("takes"))
    whole = F.expr(f"CASE WHEN size > 0 THEN sequence(place div {block_words}, "
                   f"(place + size - 1) div {block_words}) END")
    pieces = (placed(sizes, targets).withColumn("block", F.explode_outer(whole))
              .withColumn("start", F.greatest(F.col("block") * block_words - F.col("place"), F.lit(0)))
              .withColumn("end", F.least((F.col("block") + 1) * block_words - F.col("place"), F.col("size"))))
    return (pieces.join(times.hint("merge"), ["source_no", "block"], "left")  # grows with the corpus
            .select("row", "id", "digest", "source", "size", "source_size", "target",
                    F.coalesce("start", F.lit(0)).alias("start"),
                    F.coalesce(F.col("end") - F.col("start"), F.lit(0)).alias("length"),
                    F.coalesce("times", F.lit(0)).alias("times"), "takes"))


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words taken.

    Repeats count. Null or empty texts have size 0 and are never taken; rows
    with a null source form a source of their own; repeated rows stay apart.
    """
    return (mixed_pieces(docs, id_col, text_col, source_col)
            .groupBy("row", "id", "size", "source_size", "target")
            .agg(F.sum(F.col("length") * F.col("times")).alias("taken"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken"))


def sharded_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The rows of ``mix_documents`` in no order, with their ``__shard`` and ``__turn``."""
    own = Window.partitionBy("row", "copy").orderBy("start")
    follows = F.lag(F.col("start") + F.col("length")).over(own).eqNullSafe(F.col("start"))
    runs = (mixed_pieces(docs, id_col, text_col, source_col).where("times > 0 and length > 0")
            .select("row", "id", "digest", "size", "start", "length", F.posexplode("takes").alias("copy", "take"))
            .withColumn("new", (~follows).cast("int")).withColumn("run", F.sum("new").over(own))
            .groupBy("row", "id", "digest", "size", "copy", "run")
            .agg(F.min("start").alias("start"), F.sum("length").alias("words"), F.min_by("take", "start").alias("take"))
            .groupBy("id", "digest", "size").agg(F.collect_list(F.struct("take", "start", "words")).alias("__runs"))
            .withColumnsRenamed({"id": "__id", "digest": "__digest", "size": "__size"}))
    one = Window.partitionBy("__own_id", "__own_digest").orderBy("__own_id")
    texts = (docs.withColumn("__own_id", F.col(id_col)).withColumn("__own_digest", F.xxhash64(text_col))
             .withColumn("__copy", F.row_number().over(one)).where("__copy = 1"))

    def cut(words: Column, run: Column) -> Column:
        """The text from the run's first word to its last, with the white space between them."""
        part = F.array_join(F.slice(words, (run["start"] + 1).cast("int"), run["words"].cast("int")), "")
        whole = run["words"] == F.col("__size")
        return F.struct(run["take"].alias("take"), F.when(whole, F.col(text_col)).otherwise(F.regexp_replace(part, f"^{GAP}+", "")).alias("text"))

    spaced = F.regexp_extract_all(F.col(text_col), F.lit(f"{GAP}*{WORD}"), F.lit(0))  # found once for all runs
    found = F.transform(F.array(spaced), lambda words: F.transform("__runs", lambda run: cut(words, run)))[0]
    mixed = (texts.join(runs, F.col("__own_id").eqNullSafe(F.col("__id")) & F.col("__own_digest").eqNullSafe(F.col("__digest")))
             .withColumn("__found", F.explode(found)).withColumn(text_col, F.col("__found.text")))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns, F.col("__found.take.shard").alias("__shard"), F.col("__found.take.turn").alias("__turn"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The mixed corpus with the columns of ``docs``: one row per text that the mix takes.

    A text is a whole document, or a part of it that the mix drew in one piece; it
    is always a substring of the document, white space included. Documents that the
    mix leaves out, and those without words, have no row. ``n_chars`` follows the
    text where the table has that column. Each partition holds whole shards, in slot
    order, so repeats of one document lie far apart.
    """
    mixed = sharded_texts(docs, id_col, text_col, source_col)
    return mixed.repartition("__shard").sortWithinPartitions("__shard", "__turn").select(*docs.columns)


def mix_report_job(spark: SparkSession, root: str) -> DataFrame:
    return mix_report(read_table(spark, root, "documents"))
