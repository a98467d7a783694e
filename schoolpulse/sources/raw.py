"""Reading raw tables against their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .schemas import MODEL_SCHEMAS, RAW_SCHEMAS, REPEATABLE_TABLES


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


_VERIFIED: set[tuple[str, str]] = set()


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table and project it onto its declared columns.

    Raises ``SchemaMismatch`` when a required column is missing or typed
    differently. Only declared columns are selected, so Parquet reads just
    those (and Catalyst prunes further for narrower queries). A path is
    checked against the files' own schema once per application; later reads
    apply the declared schema directly and skip footer inference.
    """
    declared = (RAW_SCHEMAS | MODEL_SCHEMAS)[name]
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, path)
    if key in _VERIFIED:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    _VERIFIED.add(key)
    return df.select(*declared.fieldNames())


class RawTables:
    """Lazy accessor for the raw tables under one root folder.

    ``raw.<name>`` is the table as stored; ``raw.unique(<name>)`` drops exact
    copies of rows for the tables whose export may repeat rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS | MODEL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def unique(self, name: str) -> DataFrame:
        df = self.table(name)
        return df.dropDuplicates() if name in REPEATABLE_TABLES else df

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(RAW_SCHEMAS)
