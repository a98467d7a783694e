"""Secret scanning with the ownership of every candidate over the whole corpus.

Patterns propose candidates in each text. How many repositories and owners
hold the same value tells copied examples, which appear with many owners, from
credentials that belong to one. Candidates of the strict kinds are always
reported; those of the loose kinds, where most hits are harmless, only if few
owners have them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, settled

# Kind, pattern, group that holds the value, least length of the value.
STRICT = (
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
LOOSE = (
    ("credential", r"""(?ai:credentials?|bearer|auth|pwd|private_?key)["']?\x20*[:=\x20]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 16),
    ("vendor", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk-|AIza)[A-Za-z0-9_-]+", 0, 20),
    ("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)
# A value with as many owners is an example that people copy.
MANY_OWNERS = 3
_KINDS = [(n, kind, re.compile(pattern), group, least) for n, (kind, pattern, group, least) in enumerate(STRICT + LOOSE)]
_SPAN = pa.struct([("start", pa.int64()), ("kind_no", pa.int32()), ("end", pa.int64()), ("value", pa.int64())])


def candidates(text: str) -> list[dict]:
    """Every candidate in a text; a match whose value is too short is dropped."""
    found = []
    for n, kind, pattern, group, least in _KINDS:
        for match in pattern.finditer(text):
            value = match.group(group)
            if len(value) >= least and (n < len(STRICT) or re.search("[0-9]", value)):
                hashed = xxhash.xxh3_64_intdigest(value.encode()) - (1 << 63)
                found.append({"start": match.start(), "kind_no": n, "end": match.end(), "value": hashed})
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [candidates(text) if text else [] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), batch.column("owner"),
                                          pa.array(found, pa.list_(_SPAN))], names=["row", "id", "owner", "found"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source") -> DataFrame:
    """One row per document with the secrets in its text.

    ``secrets`` lists start, kind, end (in characters, end exclusive), and how many
    repositories (documents) and owners hold the value, by start and then kind.
    A null text has none. Rows with a null owner share one; repeated rows stay
    apart, but count once as a repository.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(owner_col).cast("string").alias("owner"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    scanned = settled(rows.mapInArrow(_scan, f"row long, id {id_type}, owner string, found array<struct<"
                                             "start long, kind_no int, end long, value long>>"))
    spans = scanned.where(F.size("found") > 0).select("row", "id", "owner", F.explode("found").alias("span"))
    held = (spans.groupBy(F.col("span.value").alias("value"), F.coalesce("owner", F.lit("")).alias("owner"), "id")
            .agg(F.lit(1)).groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("value").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners")))
    names = F.array(*(F.lit(kind[0]) for kind in STRICT + LOOSE))
    reported = (spans.join(held, F.col("span.value") == F.col("value"))
                .where((F.col("span.kind_no") < len(STRICT)) | (F.col("owners") < MANY_OWNERS))
                .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                    "span.start", "span.kind_no", "span.end", F.element_at(names, F.col("span.kind_no") + 1).alias("kind"),
                    "repositories", "owners"))).alias("secrets")))
    return (scanned.select("row", "id").join(reported, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("secrets", F.array().cast(
                reported.schema["secrets"].dataType)).alias("secrets")))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each strict kind, all spans, and a digest of the strict ones."""
    found = find_secrets(docs)
    strict = F.filter("secrets", lambda s: s["kind_no"] < len(STRICT))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda n: F.size(F.filter("secrets", lambda s: s["kind_no"] == n)).cast("long")
    own = F.filter("secrets", lambda s: s["owners"] < MANY_OWNERS)
    return found.select("doc_id", *(count(n).alias(f"n_{kind[0]}") for n, kind in enumerate(STRICT)),
                        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        F.size(own).cast("long").alias("n_owner_specific"))


def secret_report_job(spark: SparkSession, root: str) -> DataFrame:
    return secret_report(read_table(spark, root, "documents"))
