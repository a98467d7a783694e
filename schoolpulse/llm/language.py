"""Language identification by fusing evidence from text, markup and address.

For every text and language: the likelihood of its letter trigrams, the
likelihood of the language that the markup declares, and a prior from the host
it came from. Host priors are counts by language over the whole corpus,
smoothed towards the counts of the address suffix (com, org, ...), which are
smoothed towards those of everything. A row never votes for its own prior.

The trigram models are fitted on a bounded sample of the rows that declare each
language, so rare languages have one too; all counts cover all rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import keep_listed, read_table, settled

SAMPLE_ROWS = 8000  # of each language
# Rows that a language needs for a model. In a small table, this share of all rows is enough.
LEAST_ROWS = 5
LEAST_SHARE = 0.01
BINS = 1 << 14
# Trigrams of one text depend on each other: a text counts as this many at most.
MOST_TRIGRAMS = 100
SMOOTH = 5.0
LEAST_CONFIDENCE = 0.5
UNKNOWN = "und"

_SPACES = bytes(32 if x < 128 and not chr(x).isalpha() else x for x in range(256))


def trigram_bins(text: str) -> np.ndarray:
    """Bins of the byte trigrams of a text; case and all but letters are ignored."""
    raw = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_SPACES).split())
    if not raw:
        return np.empty(0, np.uint32)
    x = np.frombuffer(b" " + raw + b" ", np.uint8).astype(np.uint32)
    return ((x[:-2] * np.uint32(0x9E3779B1)) + (x[1:-1] * np.uint32(0x85EBCA77))
            + (x[2:] * np.uint32(0xC2B2AE3D))) >> np.uint32(18)


def fit_trigrams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities by trigram bin, from ``declared`` and ``text``.

    The last column is the model of text in no language: all bins alike.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(*(batch.column(c).to_pylist() for c in ("declared", "text"))):
                found = np.bincount(trigram_bins(text), minlength=BINS)
                counts[language] = counts.get(language, 0) + found
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array([c.astype(np.float64).tobytes() for c in counts.values()], pa.binary())],
            names=["declared", "counts"])

    known = labelled.where("declared IS NOT NULL AND text IS NOT NULL")
    rows = {r["declared"]: r["count"] for r in known.groupBy("declared").count().collect()}  # by two letters, so few
    enough = min(LEAST_ROWS, max(2, LEAST_SHARE * sum(rows.values())))
    languages = sorted(k for k, n in rows.items() if n >= enough)
    limits = labelled.sparkSession.createDataFrame(
        [(k, int(min(1.0, SAMPLE_ROWS / rows[k]) * (1 << 30))) for k in languages], "declared string, below long")
    sample = (known.join(F.broadcast(limits), "declared")
              .where(F.pmod(F.xxhash64(F.lit(7), "key"), F.lit(1 << 30)) < F.col("below")))
    bins = defaultdict(lambda: np.zeros(BINS))
    for part in (sample.select("declared", "text").repartition(8, "declared")
                 .mapInArrow(count, "declared string, counts binary").collect()):
        bins[part["declared"]] += np.frombuffer(part["counts"])
    table = [np.log(0.9 * bins[k] / max(1, bins[k].sum()) + 0.1 / BINS) for k in languages]
    return languages, np.stack([*table, np.full(BINS, -np.log(BINS))], axis=1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def identify_languages(texts: DataFrame) -> DataFrame:
    """The language of every row of ``texts``: key, text, declared, host.

    ``key`` identifies a row for sampling only; further columns come along,
    ``text`` doesn't. Adds ``language`` (``und`` if ``kept`` is false), ``confidence`` and ``kept``.
    A row is kept if it has letters, some language explains it better than
    chance, and that language is more likely than all others together. Any
    column may be null: a missing text is not kept, missing evidence is neutral.
    If no language is declared often enough to be known, nothing speaks against a
    text: all rows with letters are kept, as ``und``.
    """
    code = F.lower(F.substring(F.trim("declared"), 1, 2))
    texts = texts.withColumn("declared", F.when(code.rlike("^[a-z]{2}$"), code))
    languages, table = fit_trigrams(texts)
    rest = [c for c in texts.columns if c != "text"]
    kinds = len(languages) + 1

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, kinds))
            seen = np.zeros(batch.num_rows, np.int64)
            for k, text in enumerate(batch.column("text").to_pylist()):
                if text:
                    bins = trigram_bins(text)
                    seen[k] = len(bins)
                    if len(bins):
                        out[k] = np.bincount(bins, minlength=BINS) @ table * min(1.0, MOST_TRIGRAMS / len(bins))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(seen), pa.array(list(out), pa.list_(pa.float64()))],
                names=[*rest, "trigrams", "likelihood"])

    schema = T.StructType([*texts.select(*rest).schema, T.StructField("trigrams", T.LongType()),
                           T.StructField("likelihood", T.ArrayType(T.DoubleType()))])
    scored = settled(texts.mapInArrow(likelihoods, schema)
                     .withColumn("best", F.expr("array_position(likelihood, array_max(likelihood))").cast("int"))
                     .withColumn("suffix", F.regexp_extract("host", r"\.([A-Za-z]+)$", 1)))
    places = range(1, kinds + 1)

    def votes(*by: str) -> DataFrame:
        """Rows by text-only language, as an array, for each value of ``by``."""
        return scored.where("trigrams > 0").groupBy(*by).agg(
            F.array(*(F.count(F.when(F.col("best") == k, 1)).cast("double") for k in places)).alias("votes"))

    overall = votes().first()["votes"]
    whole = F.array(*(F.lit((v + 1) / (sum(overall) + kinds)) for v in overall))

    def smoothed(counts: str, parent: Column) -> Column:
        """Shares of ``counts`` without the row's own vote, drawn towards ``parent``."""
        own = lambda v, k: v - F.when((F.col("trigrams") > 0) & (F.col("best") == k + 1), 1.0).otherwise(0.0)
        left = F.transform(F.coalesce(counts, F.array(*[F.lit(0.0)] * kinds)),
                           lambda v, k: F.greatest(own(v, k), F.lit(0.0)))
        return F.zip_with(left, parent, lambda v, p: (v + SMOOTH * p) / (_sum(left) + SMOOTH))

    declared = votes("declared").withColumnRenamed("votes", "says")
    of_language = F.array(*(F.lit(float(v)) for v in overall))
    claim = F.when(F.col("declared").isNull(), F.array(*[F.lit(1.0)] * kinds)).otherwise(
        F.zip_with(F.coalesce("says", F.array(*[F.lit(0.0)] * kinds)), of_language,
                   lambda v, n: (v + 0.5) / (n + 0.5 * kinds)))
    joined = (scored.join(votes("host").withColumnRenamed("votes", "of_host"), "host", "left")
              .join(votes("suffix").withColumnRenamed("votes", "of_suffix"), "suffix", "left")
              .join(declared, "declared", "left")
              .withColumn("prior_suffix", smoothed("of_suffix", whole))
              .withColumn("prior", F.when(F.col("host").isNull(), whole).otherwise(smoothed("of_host", F.col("prior_suffix"))))
              .withColumn("log_odds", F.zip_with(F.zip_with("likelihood", "prior", lambda x, p: x + F.log(p)),
                                                 claim, lambda x, c: x + F.log(c)))
              .withColumn("top", F.array_max("log_odds"))
              .withColumn("place", F.expr("array_position(log_odds, top)").cast("int"))
              .withColumn("confidence", 1 / _sum(F.transform("log_odds", lambda x: F.exp(x - F.col("top"))))))
    kept = (F.col("trigrams") > 0) & (F.col("place") < kinds) & (F.col("confidence") > LEAST_CONFIDENCE)
    if not languages:
        kept = F.col("trigrams") > 0
    names = F.array(*map(F.lit, [*languages, UNKNOWN]))
    return joined.select(*rest, F.when(kept, F.element_at(names, F.col("place"))).otherwise(UNKNOWN).alias("language"),
                         "confidence", kept.alias("kept"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Visible text, declared language and host of raw web pages (``page_id``, ``url``, ``html``)."""
    hidden = r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>|&[a-z]+;"
    return pages.select(
        F.col("page_id"), F.regexp_replace("html", hidden, " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("declared"),
        F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1)).alias("host"))


def corpus_languages(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """The language of every document and every web page.

    Documents carry their declared language in ``lang`` and their origin in
    ``source``. Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("page_id"), "text",
                            F.col("lang").alias("declared"), F.col("source").alias("host"))
    web = page_evidence(pages).select(F.lit(None).cast("long").alias("doc_id"), F.col("page_id").cast("long"),
                                      "text", "declared", "host")
    return identify_languages(docs.union(web).withColumn("key", F.coalesce("doc_id", -1 - F.col("page_id")))).drop("key")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language is known, with all their columns."""
    rows = docs.select("doc_id", F.col("doc_id").alias("key"), "text", F.col("lang").alias("declared"),
                       F.col("source").alias("host"), F.xxhash64("text").alias("digest"))
    kept = identify_languages(rows).where("kept").select("doc_id", F.col("digest").alias("__digest"))
    return keep_listed(docs.withColumn("__digest", F.xxhash64("text")), kept, ["doc_id", "__digest"], once=False).drop("__digest")


def corpus_languages_job(spark: SparkSession, root: str) -> DataFrame:
    return corpus_languages(read_table(spark, root, "documents"), read_table(spark, root, "pages"))
